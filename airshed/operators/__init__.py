"""Analytics as DataFrame-to-DataFrame transformations. None depends on the system clock or a hard-coded path."""
