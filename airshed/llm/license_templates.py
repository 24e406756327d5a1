"""Templates for common license texts and notices, written in the `automata` markup."""

from typing import NamedTuple


class Template(NamedTuple):
    """A text pattern and its license label. A mention only names a license; other templates state or grant one."""

    label: str
    markup: str
    is_mention: bool = False


# Common names of four license families.
MENTIONS = (
    Template("gpl", "GNU General Public License", is_mention=True),
    Template("apache", "Apache License", is_mention=True),
    Template("cc-by", "CC BY", is_mention=True),
    Template("mit", "MIT License", is_mention=True),
)

_GRANT_CLAUSE = "(licensed|released|distributed|published|available) under [the terms of] [the|a|an]"

_GNU_NOTICE = """you can redistribute it and/or modify it under the terms of the GNU {family} General Public License
    as published by the Free Software Foundation, [either] version {version} [of the License]
    [, or at your option any later version]"""

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this {work:1-12}, to deal in
    the (Software|Materials) without restriction, including without limitation the rights to use, copy, modify, merge,
    publish, distribute, sublicense, and/or sell copies of the (Software|Materials), and to permit persons to whom the
    (Software is|Materials are) furnished to do so, subject to the following conditions: The above copyright notice and
    this permission notice [including the next paragraph] shall be included in all copies or substantial portions of
    the (Software|Materials)"""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
    the following conditions are met: {bullet:0-1} Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer. {bullet:0-1} Redistributions in binary form must
    reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation
    and/or other materials provided with the distribution."""

_NO_ENDORSEMENT = """{bullet:0-1} (Neither the (name|names) of {holder:1-20} may|The name of {holder:1-12} may not) be
    used to endorse or promote products derived from this software without specific prior written permission."""

_ISC = """Permission to use, copy, modify, and [or] distribute this software for any purpose with or without fee is
    hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

# Maps each GNU license label to its name qualifier and versions.
_GNU_FAMILIES = {
    "gpl": ("", ("2.0", "3.0")),
    "lgpl": ("Lesser", ("2.1", "3.0")),
    "agpl": ("Affero", ("3.0",)),
}

# Creative Commons license elements by abbreviation, and their valid combinations.
_CC_ELEMENTS = {
    "by": "Attribution",
    "nc": "(NonCommercial|Non Commercial)",
    "sa": "(ShareAlike|Share Alike)",
    "nd": "(NoDerivatives|NoDerivs|No Derivatives)",
}
_CC_LICENSES = ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")
_CC_VERSION = "(1|2|3|4) (0|5)"

# Labels that are also SPDX identifiers.
_SPDX_LABELS = (
    "mit",
    "isc",
    "bsd-2-clause",
    "bsd-3-clause",
    "apache-2.0",
    "mpl-2.0",
    "unlicense",
    "cc0-1.0",
    *(
        f"{label}-{version}"
        for label, (_, versions) in _GNU_FAMILIES.items()
        for version in versions
    ),
)


def _gnu_templates(label: str, family: str, version: str) -> tuple[Template, Template]:
    number = version.replace(".0", " [0]")
    name = f"(GNU {family} General Public License|[GNU] {label}) (version {number}|v{number}|{number})"
    notice = _GNU_NOTICE.format(family=family, version=number)
    return Template(f"{label}-{version}", f"{_GRANT_CLAUSE} {name}"), Template(
        f"{label}-{version}", notice
    )


def _cc_template(code: str) -> Template:
    """Build a CC grant template. A version or "License" must follow the name, so stricter variants do not match."""
    full_name = " ".join(_CC_ELEMENTS[element] for element in code.split("-"))
    return Template(
        f"cc-{code}",
        f"{_GRANT_CLAUSE} (CC {code}|Creative Commons {full_name}) ({_CC_VERSION}|License)",
    )


def _cc_code_template(code: str) -> Template:
    """Build a template for a bare CC code, as in a credit line. A prefix of a stricter code requires a version."""
    is_prefix = any(other.startswith(f"{code}-") for other in _CC_LICENSES)
    return Template(
        f"cc-{code}", f"CC {code} {_CC_VERSION if is_prefix else f'[{_CC_VERSION}]'}"
    )


LICENSES = (
    *MENTIONS,
    Template("mit", f"{_GRANT_CLAUSE} MIT License"),
    Template("mit", _MIT),
    Template("isc", _ISC),
    Template("bsd-2-clause", f"{_BSD} THIS SOFTWARE IS PROVIDED"),
    Template("bsd-3-clause", f"{_BSD} {_NO_ENDORSEMENT}"),
    Template(
        "apache-2.0",
        f"""{_GRANT_CLAUSE} Apache License, ([Version] 2|v2) [0]
        [the "License"; you may not use this {{work:1-2}} except in compliance with the License]""",
    ),
    Template(
        "mpl-2.0",
        f"({_GRANT_CLAUSE}|subject to the terms of the) Mozilla Public License, [v|version] 2.0",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered {work:1-3} released into the public domain",
    ),
    Template("cc0-1.0", f"{_GRANT_CLAUSE} [Creative Commons] CC0 [1.0]"),
    Template("all-rights-reserved", "[Copyright {holder:1-12}] All rights reserved"),
    *(
        build_template(code)
        for code in _CC_LICENSES
        for build_template in (_cc_template, _cc_code_template)
    ),
    *(Template(label, f"SPDX-License-Identifier: {label}") for label in _SPDX_LABELS),
    *(
        template
        for label, (family, versions) in _GNU_FAMILIES.items()
        for version in versions
        for template in _gnu_templates(label, family, version)
    ),
)
