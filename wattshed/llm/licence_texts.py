"""Built-in licence definitions, keyed by SPDX id.

Short licences and standard notices are stored as full text, and long licences as digests. Additional licences
can be loaded from files with `wattshed.llm.licences.read_licences`.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

# Full texts of short licences and the standard headers of longer ones.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following
conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions
of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED
TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
DEALINGS IN THE SOFTWARE."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.
{further_clause}

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY
DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO,
PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""

_NO_ENDORSEMENT_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION
WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_RETAIN_NOTICE_CLAUSE = ", provided that the above copyright notice and this permission notice appear in all copies"

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
except in compliance with the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See
the License for the specific language governing permissions and limitations under the License."""

_ASF_PREAMBLE = """Licensed to the Apache Software Foundation (ASF) under one or more contributor license
agreements. See the NOTICE file distributed with this work for additional information regarding copyright
ownership. The ASF licenses this file to You"""

_GNU_GRANT = """This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU
{kind} General Public License as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version."""

# The variant and version used in each GNU licence's grant notice.
_GNU_LICENCES = {
    "GPL-2.0-or-later": ("", "2"),
    "GPL-3.0-or-later": ("", "3"),
    "LGPL-2.1-or-later": ("Lesser", "2.1"),
    "LGPL-3.0-or-later": ("Lesser", "3"),
    "AGPL-3.0-or-later": ("Affero", "3"),
}

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""

FULL_TEXTS = {
    "MIT": _MIT,
    "BSD-2-Clause": _BSD.format(further_clause=""),
    "BSD-3-Clause": _BSD.format(further_clause=_NO_ENDORSEMENT_CLAUSE),
    "ISC": _ISC.format(condition=_RETAIN_NOTICE_CLAUSE),
    "0BSD": _ISC.format(condition=""),
    "Apache-2.0": _APACHE_HEADER,
    "MPL-2.0": _MOZILLA_HEADER,
}

# The prefix of each long licence's canonical text, then (length, digest) pairs for the published version and for
# common variants without the appendix. Computed by `wattshed.llm.licences.licence_digests`.
LONG_TEXT_DIGESTS = {
    "Apache-2.0": (
        b"apachelicensever",
        (8273, "f60f8d2e92e99fe178d9276783a2fd857f8a3f6edf37446a099e0483cebce6d2"),
        (7428, "e5973be2bfbeb124ea99d765ba259a425d123f4b33b3acb078ceb3a802d757fa"),
        (7405, "4a5c997f699d48a9d5d896407c9483ff173d598244ff0c434b9d500b0a6e23c1"),
    ),
    "MPL-2.0": (
        b"mozillapubliclic",
        (11893, "1ad75b369e4e70a88e672e50e3e71cf8f93cdda3a54d15eeba5341c3331f51af"),
    ),
    "GPL-2.0-only": (
        b"gnugeneralpublic",
        (14091, "4ce6d0c98d5efc1c03fc306594b9d262d4fe5bfb3bfaaab477ca4d5e167f9128"),
        (11956, "06143679bb24e36da35515f18e869f1cfafb4c0d516967c0018a0bc506af500f"),
    ),
    "GPL-3.0-only": (
        b"gnugeneralpublic",
        (27651, "4d64639dc0e9fb34ba5adaf0bd23f028c1cef6103882884f1b3fdb1a25da7840"),
        (25684, "577fbeaa5dac15b3d2f639357a087558475ef8b565b6461cbecbcf96d1d8c8e0"),
    ),
    "LGPL-2.1-only": (
        b"gnulessergeneral",
        (20779, "1cb18aa0d94808854823fdc06278f676b179c133c4512bfc2281c5934aea3a7a"),
        (19265, "09a89980b72ea6dd1266b713c4c352ea30a979e269f5dfee991023be6c06d3e5"),
    ),
    "LGPL-3.0-only": (
        b"gnulessergeneral",
        (5854, "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98"),
    ),
    "CC0-1.0": (
        b"creativecommonsl",
        (5582, "e323b5c330fc792a1c407eeb4ecc42c73d20c72a11b5f875e8cc746e7bf22a53"),
    ),
}

# Creative Commons licence conditions and their valid combinations.
_CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_COMBINATIONS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")


def _creative_commons_name(terms: str) -> str:
    return f"Creative Commons {' '.join(map(_CC_CONDITIONS.get, terms.split('-')))} 4.0 International License"


# Licence names and aliases used in titles and notices.
LICENCE_NAMES = {
    "MIT": ("MIT License", "MIT License (MIT)"),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License"),
    "ISC": ("ISC License",),
    "0BSD": ("BSD Zero Clause License",),
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ),
    "MPL-2.0": ("Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"),
    "GPL-2.0-only": ("GNU General Public License, version 2", "GNU GPL v2", "GPLv2"),
    "GPL-3.0-only": ("GNU General Public License, version 3", "GNU GPL v3", "GPLv3"),
    "LGPL-2.1-only": ("GNU Lesser General Public License, version 2.1", "LGPLv2.1"),
    "LGPL-3.0-only": ("GNU Lesser General Public License, version 3", "LGPLv3"),
    "AGPL-3.0-only": ("GNU Affero General Public License, version 3", "AGPLv3"),
    "CC0-1.0": ("CC0", "CC0 1.0 Universal"),
    **{
        f"CC-{terms}-4.0": (_creative_commons_name(terms),)
        for terms in _CC_COMBINATIONS
    },
}

# Phrases combined to form the prefix of a one-sentence licence notice.
_SUBJECTS = ("", "This work is", "This project is", "This software is", "This file is")
_VERBS = ("licensed under", "released under", "distributed under", "available under")
_ARTICLES = ("", "a", "the", "the terms of the")

ALL_RIGHTS_RESERVED = "LicenseRef-all-rights-reserved"


def iter_licence_texts() -> Iterator[tuple[str, str]]:
    """Yield an (SPDX id, text) pair for every variant of the built-in licence texts and notices."""
    yield ALL_RIGHTS_RESERVED, "All rights reserved."
    yield "Apache-2.0", _ASF_PREAMBLE + _APACHE_HEADER.removeprefix("Licensed")
    for (licence, (kind, version)), work in product(
        _GNU_LICENCES.items(), ("program", "library", "file")
    ):
        yield licence, _GNU_GRANT.format(work=work, kind=kind, version=version)
    for licence, names in LICENCE_NAMES.items():
        yield licence, f"SPDX-License-Identifier: {licence}"
        for words in product(_SUBJECTS, _VERBS, _ARTICLES, (licence, *names)):
            yield licence, " ".join(words)
    original_isc = FULL_TEXTS["ISC"].replace("and/or distribute", "and distribute")
    for licence, text in (*FULL_TEXTS.items(), ("ISC", original_isc)):
        for heading in product(
            ("", "The"), ("", *LICENCE_NAMES[licence]), ("", "All rights reserved.")
        ):
            yield licence, "\n".join([*heading, text])
