"""Prepare text for language-model training: cleaning, deduplication, scanning, formatting and mixing.

Operators take a DataFrame with `doc_id` and `text` columns. Reporting operators ignore all other columns, while
filtering and rewriting operators pass them through unchanged, regardless of name. Only mixing adds a column, `epoch`,
replacing any existing column with that name. Null text is treated as an empty string, except in the manifest.
"""

from pyspark import cloudpickle

import airshed

# Pickle this package by value so that executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(airshed)
