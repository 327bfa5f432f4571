"""Built-in licence catalogue: full texts of short licences, standard headers and notices."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

# Published texts of short licences and standard headers of long licences, keyed by SPDX identifier.
_ISC_DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE.
"""
_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
LICENSE_TEXTS = {
    "0BSD": f"""
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted.
{_ISC_DISCLAIMER}""",
    "Apache-2.0": """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License.
""",
    "BSD-2-Clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "BSD-3-Clause": f"""{_BSD_CONDITIONS}
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
{_BSD_DISCLAIMER}""",
    "GPL-3.0": """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later
version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details.

You should have received a copy of the GNU General Public License along with this program. If not, see
<https://www.gnu.org/licenses/>.
""",
    "ISC": f"""
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
{_ISC_DISCLAIMER}""",
    "MIT": """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
""",
    "MPL-2.0": """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
""",
}

# Full licence names by identifier, and the fragments used to generate one-line notices.
_LICENSE_NAMES = {
    "0BSD": "Zero-Clause BSD License",
    "BSD-2-Clause": "BSD 2-Clause License",
    "BSD-3-Clause": "BSD 3-Clause License",
    "ISC": "ISC License",
    "MIT": "MIT License",
}
_VERSIONED_LICENSE_NAMES = {
    "AGPL-3.0": "GNU Affero General Public License",
    "Apache-2.0": "Apache License",
    "CC-BY-4.0": "Creative Commons Attribution",
    "CC-BY-NC-4.0": "Creative Commons Attribution-NonCommercial",
    "CC-BY-NC-ND-4.0": "Creative Commons Attribution-NonCommercial-NoDerivatives",
    "CC-BY-NC-SA-4.0": "Creative Commons Attribution-NonCommercial-ShareAlike",
    "CC-BY-ND-4.0": "Creative Commons Attribution-NoDerivatives",
    "CC-BY-SA-4.0": "Creative Commons Attribution-ShareAlike",
    "CC0-1.0": "Creative Commons Zero",
    "GPL-2.0": "GNU General Public License",
    "GPL-3.0": "GNU General Public License",
    "LGPL-2.1": "GNU Lesser General Public License",
    "LGPL-3.0": "GNU Lesser General Public License",
    "MPL-2.0": "Mozilla Public License",
}
_SUBJECTS = (
    "",
    "This work is",
    "This file is",
    "This project is",
    "This software is",
    "Text is",
)
_VERBS = ("licensed", "released", "distributed", "available")
_ARTICLES = ("", "a", "the", "the terms of the")

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def iter_license_statements() -> Iterator[tuple[str, str]]:
    """Yield an ``(identifier, text)`` pair for each variant of a licence text or notice."""
    yield ALL_RIGHTS_RESERVED, "All rights reserved."
    for identifier, text in LICENSE_TEXTS.items():
        titles = [
            title
            for name in _get_license_aliases(identifier)
            for title in (name, f"The {name}")
        ]
        for title, rights_notice in product(
            ["", *titles], ("", "All rights reserved.")
        ):
            yield identifier, f"{title}\n{rights_notice}\n{text}"
    for identifier in _LICENSE_NAMES | _VERSIONED_LICENSE_NAMES:
        yield identifier, f"SPDX-License-Identifier: {identifier}"
        for subject, verb, article, name in product(
            _SUBJECTS, _VERBS, _ARTICLES, _get_license_aliases(identifier)
        ):
            yield identifier, f"{subject} {verb} under {article} {name}."


def _get_license_aliases(identifier: str) -> list[str]:
    if identifier in _LICENSE_NAMES:
        return [
            identifier,
            _LICENSE_NAMES[identifier],
            f"{_LICENSE_NAMES[identifier]} ({identifier})",
        ]
    name = _VERSIONED_LICENSE_NAMES[identifier]
    version = identifier.rpartition("-")[2]
    if identifier.startswith("CC"):
        return [
            identifier,
            f"{identifier} License",
            f"{name} {version}",
            f"{name} {version} International License",
        ]
    versions = dict.fromkeys((version, version.removesuffix(".0")))
    return [
        identifier,
        *(
            f"{name} {prefix} {number}"
            for prefix, number in product(("", "v", "version"), versions)
        ),
    ]
