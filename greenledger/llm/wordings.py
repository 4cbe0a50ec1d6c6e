"""Wording of common licence notices, by SPDX identifier.

Each licence has its whole notice, the opening of it that is often quoted alone,
and the short forms that name it.
"""

from __future__ import annotations

MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
    " documentation files (the Software), to deal in the Software without restriction, including without limitation"
    " the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"
)
APACHE = (
    "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance"
    " with the License. You may obtain a copy of the License at"
)
BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
    " the following conditions are met"
)
BSD_COPIES = (
    ": 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the"
    " following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of"
    " conditions and the following disclaimer in the documentation and/or other materials provided with the"
    " distribution."
)
BSD_ADVERTISING = (
    " 3. All advertising materials mentioning features or use of this software must display the following"
    " acknowledgement: This product includes software developed by the organization."
)
BSD_NAMES = (
    " Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote"
    " products derived from this software without specific prior written permission."
)
BSD_WARRANTY = (
    " THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS AS IS AND ANY EXPRESS OR IMPLIED WARRANTIES,"
    " INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE"
    " DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,"
    " INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF"
    " SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY"
    " THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING"
    " IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
ISC = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
    " granted, provided that the above copyright notice and this permission notice appear in all copies."
)


def named(name: str) -> list[str]:
    """The short forms that name a licence."""
    return [f"{how} under the {name}." for how in ("Licensed", "Released", "This work is licensed")]


def gnu(name: str, version: str) -> list[str]:
    """Notices of a GNU licence."""
    licence = f"GNU {name} General Public License".replace("  ", " ")
    terms = f"This program is free software: you can redistribute it and/or modify it under the terms of the {licence}"
    opening = f"{terms} as published by the Free Software Foundation, either version {version} of the License"
    whole = (
        f"{opening}, or (at your option) any later version. This program is distributed in the hope that it will be"
        " useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A"
        f" PARTICULAR PURPOSE. See the {licence} for more details. You should have received a copy of the {licence}"
        " along with this program. If not,"
    )
    return [
        *named(f"{licence}, version {version}"), f"Licensed under version {version} of the {licence}.",
        f"{terms} version {version} as published by the Free Software Foundation.", opening,
        f"{whole} see https://www.gnu.org/licenses/.",
        f"{whole} write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA.",
    ]


def creative_commons(parts: str, version: str) -> list[str]:
    """Short forms of a Creative Commons licence, such as ``BY-NC`` 4.0."""
    words = {"BY": "Attribution", "NC": "NonCommercial", "ND": "NoDerivatives", "SA": "ShareAlike"}
    if version < "4":
        words["ND"] = "NoDerivs"
    name = "-".join(words[part] for part in parts.split("-"))
    region = {"4.0": "International", "3.0": "Unported"}.get(version, "Generic")
    return [
        f"Licensed under CC {parts} {version}.",
        f"Licensed under a Creative Commons {name} {version} License.",
        f"This work is licensed under a Creative Commons {name} {version} {region} License.",
    ]


TEMPLATES = {
    "MIT": [
        "Released under the MIT License.",
        MIT,
        MIT + ", and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"
        " The above copyright notice and this permission notice shall be included in all copies or substantial portions"
        " of the Software. THE SOFTWARE IS PROVIDED AS IS, WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING"
        " BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."
        " IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY,"
        " WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE"
        " OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
        "Licensed under the MIT License.",
    ],
    "Apache-2.0": [
        *named("Apache License, Version 2.0"),
        APACHE,
        APACHE + " http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,"
        " software distributed under the License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF"
        " ANY KIND, either express or implied. See the License for the specific language governing permissions and"
        " limitations under the License.",
    ],
    "GPL-1.0": gnu("", "1"),
    "GPL-2.0": gnu("", "2"),
    "GPL-3.0": gnu("", "3"),
    "LGPL-2.0": gnu("Library", "2") + gnu("Lesser", "2"),
    "LGPL-2.1": gnu("Lesser", "2.1"),
    "LGPL-3.0": gnu("Lesser", "3"),
    "AGPL-3.0": gnu("Affero", "3"),
    "MPL-1.1": [
        *named("Mozilla Public License, Version 1.1"),
        "The contents of this file are subject to the Mozilla Public License Version 1.1 (the License); you may not use"
        " this file except in compliance with the License. You may obtain a copy of the License at"
        " http://www.mozilla.org/MPL/ Software distributed under the License is distributed on an AS IS basis, WITHOUT"
        " WARRANTY OF ANY KIND, either express or implied. See the License for the specific language governing rights"
        " and limitations under the License.",
    ],
    "MPL-2.0": [
        *named("Mozilla Public License, Version 2.0"),
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was"
        " not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ],
    "ISC": [
        *named("ISC License"),
        ISC,
        ISC + " THE SOFTWARE IS PROVIDED AS IS AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE"
        " INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR"
        " ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE,"
        " DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN"
        " CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.",
    ],
    "BSD": [BSD, *named("BSD License")],
    "BSD-2-Clause": [BSD + BSD_COPIES + BSD_WARRANTY],
    "BSD-3-Clause": [BSD + BSD_COPIES + " 3." + BSD_NAMES + BSD_WARRANTY],
    "BSD-4-Clause": [BSD + BSD_COPIES + BSD_ADVERTISING + " 4." + BSD_NAMES + BSD_WARRANTY],
} | {
    f"CC-{parts}-{version}": creative_commons(parts, version)
    for parts in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")
    for version in ("1.0", "2.0", "2.5", "3.0", "4.0")
}
