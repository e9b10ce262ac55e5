"""Templates for license detection: license names, standard notices and full license texts."""

import re
from collections.abc import Iterator
from importlib.resources import files
from typing import NamedTuple


class Template(NamedTuple):
    """A reference text for a license.

    A match must contain all `essential` words, which identify the license. An `exact` template is
    too short for fuzzy matching.
    """

    license: str
    text: str
    essential: str = ""
    exact: bool = False


# SPDX identifiers mapped to the names used in license notices.
_LICENSE_NAMES = {
    "AGPL-3.0": [
        "Affero General Public License, version 3",
        "AGPL v3",
        "Affero GPL v3",
    ],
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "Apache Software License, Version 2.0",
    ],
    "Artistic-2.0": ["Artistic License 2.0"],
    "BSD-2-Clause": ["2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "BSL-1.0": ["Boost Software License"],
    "CC0-1.0": ["CC0", "CC0 1.0", "creativecommons.org/publicdomain/zero/1.0"],
    "EPL-1.0": ["Eclipse Public License 1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0"],
    "GFDL-1.2": ["GNU Free Documentation License, Version 1.2", "GFDL 1.2"],
    "GFDL-1.3": ["GNU Free Documentation License, Version 1.3", "GFDL 1.3"],
    "GPL-2.0": ["GNU General Public License, version 2", "GPL v2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GPL v3"],
    "LGPL-2.0": [
        "Lesser General Public License, version 2",
        "Library General Public License, version 2",
        "LGPL v2",
    ],
    "LGPL-2.1": [
        "Lesser General Public License, version 2.1",
        "LGPL v2.1",
        "Lesser GPL v2.1",
    ],
    "LGPL-3.0": [
        "Lesser General Public License, version 3",
        "LGPL v3",
        "Lesser GPL v3",
    ],
    "LicenseRef-BSD": ["BSD License", "BSD-style License"],
    "MIT": ["MIT/X11 License", "MIT-style License"],
    "MPL-1.1": ["Mozilla Public License, Version 1.1", "MPL 1.1"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "MPL 2.0"],
    "Unlicense": ["The Unlicense", "License: Unlicense"],
}

# Identifiers that count as a license name only within one of the phrases below.
_STANDALONE_LICENSE_IDS = (
    "Apache-2.0 BSD-2-Clause BSD-3-Clause BSD-3-Clause-Clear ISC MIT MIT-0 Zlib".split()
)
_PHRASES = ("{} License", "License: {}", "Licensed under {}", "Licensed under the {}")

# Creative Commons conditions (abbreviation to full name) and license versions.
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
_CREATIVE_COMMONS_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

# Published license texts and file headers, without their copyright lines.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met: 1. Redistributions of
source code must retain the above copyright notice, this list of conditions and the following
disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list
of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_GNU_HEADER = """is free software: you can redistribute it and/or modify it under the terms of the
GNU {name} Public License as published by the Free Software Foundation, either version {version} of
the License, or (at your option) any later version."""
_GNU_PHRASES = (
    "version {version} of the GNU {name} Public License",
    "GNU {name} Public License as published by the Free Software Foundation, version {version}",
)
_GNU_LICENSES = {
    "AGPL-3.0": ("Affero General", "3"),
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.0": ("Library General", "2"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
}

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at"""

_UNLICENSE = "This is free and unencumbered software released into the public domain."

_APPENDIX_PATTERN = (
    r"END OF TERMS AND CONDITIONS|ADDENDUM: How to use|(?i:\nExhibit A -)"
)


def _names() -> Iterator[tuple[str, str]]:
    yield from (
        (license_id, name)
        for license_id, names in _LICENSE_NAMES.items()
        for name in names
    )
    yield from (
        (name, phrase.format(name))
        for name in _STANDALONE_LICENSE_IDS
        for phrase in _PHRASES
    )
    for license_id, (name, version) in _GNU_LICENSES.items():
        yield from (
            (license_id, phrase.format(name=name, version=version))
            for phrase in _GNU_PHRASES
        )
    for abbreviation, full_name in _CREATIVE_COMMONS_TERMS.items():
        url = f"creativecommons.org/licenses/{abbreviation}"
        names = f"CC {abbreviation}", f"Creative Commons {full_name}", url
        for version in _CREATIVE_COMMONS_VERSIONS:
            yield from (
                (f"CC-{abbreviation}-{version}", f"{name} {version}") for name in names
            )
        # SPDX has no unversioned identifier. Skip bare "CC by", which can also refer to email.
        yield from (
            (f"LicenseRef-CC-{abbreviation}", name) for name in names if name != "CC BY"
        )


def _build_templates() -> Iterator[Template]:
    yield from (Template(license_id, name, exact=True) for license_id, name in _names())
    for license_id, (name, version) in _GNU_LICENSES.items():
        header = _GNU_HEADER.format(name=name, version=version)
        yield Template(license_id, header, f"{name} {version}")
    yield Template("Apache-2.0", _APACHE_HEADER, "Apache")
    yield Template("BSD-2-Clause", _BSD_CONDITIONS)
    yield Template(
        "BSD-3-Clause", f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT}", "endorse promote"
    )
    yield Template("ISC", _ISC)
    yield Template("MIT", _MIT)
    yield Template("MPL-2.0", _MOZILLA_HEADER, "Mozilla")
    yield Template("Unlicense", _UNLICENSE, "unencumbered")
    yield Template("LicenseRef-All-Rights-Reserved", "All rights reserved", exact=True)


def _terms() -> Iterator[Template]:
    """Load the published texts in `license_texts`, using each file name as the license id."""
    for file in sorted((files("ratebook.llm") / "license_texts").iterdir(), key=str):
        # Drop the appendix: it only shows a file header that is nearly the same in several licenses.
        terms, *_ = re.split(_APPENDIX_PATTERN, file.read_text(encoding="utf-8"))
        yield Template(file.name.removesuffix(".txt"), terms)


TEMPLATES = tuple(_build_templates())
TERMS = tuple(_terms())

# Every template contains at least one of these cue words. Only the text around them is scanned.
LICENSE_CUE_PATTERN = (
    r"licen[cs]e|copyright|rights\s+reserved|permission|redistribut|warrant|public\s+domain"
    r"|creative\s*commons|\bcc[\s-]+by\b|\bcc0\b|\bgnu\b|\b[al]?gpl|\bgfdl|\bmpl"
)
