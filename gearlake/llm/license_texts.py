"""Text templates for common licenses and their notices, by SPDX identifier.

An asterisk is a placeholder for the copyright holder's name.
"""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A reference text used to detect a license."""

    license: str
    text: str


# Every template contains at least one of these word stems. Only text near them is scanned.
CUE_WORDS = (
    "licen",
    "copyright",
    "reserved",
    "permission",
    "distribut",
    "warrant",
    "damage",
    "software",
    "domain",
    "creative",
)

_BSD_TERMS = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
* Redistributions of source code must retain the above copyright notice, this list of conditions and
the following disclaimer.
* Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""

_BSD_ENDORSEMENT = """
* Neither the name of * nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""

_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY * "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT
LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL * BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY,
OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE.
"""

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL * BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN
AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR
THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies.
"""

_APACHE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License.
"""

_MOZILLA = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."

_GNU = """
is free software: you can redistribute it and/or modify it under the terms of the {} as published by
the Free Software Foundation, either version {} of the License, or (at your option) any later
version.
"""

# GNU licenses as (identifier, name, version).
_GNU_LICENSES = [
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
]

# Creative Commons license abbreviations mapped to their full names.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# One-line templates start at "under" so they match after "licensed", "released" or "distributed".
TEMPLATES = (
    LicenseTemplate("MIT", _MIT),
    LicenseTemplate("MIT", "under the MIT License"),
    LicenseTemplate("ISC", _ISC),
    LicenseTemplate("BSD-2-Clause", _BSD_TERMS + _BSD_DISCLAIMER),
    LicenseTemplate("BSD-3-Clause", _BSD_TERMS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER),
    LicenseTemplate("Apache-2.0", _APACHE),
    LicenseTemplate("Apache-2.0", "under the Apache License, Version 2.0"),
    LicenseTemplate("MPL-2.0", _MOZILLA),
    *(
        LicenseTemplate(f"{spdx_id}-or-later", _GNU.format(*format_args))
        for spdx_id, *format_args in _GNU_LICENSES
    ),
    *(
        LicenseTemplate(spdx_id, f"under the {name}, version {version}")
        for spdx_id, name, version in _GNU_LICENSES
    ),
    *(
        LicenseTemplate(f"CC-{abbrev}-4.0", f"licensed under CC {abbrev} 4.0")
        for abbrev in _CREATIVE_COMMONS
    ),
    *(
        LicenseTemplate(
            f"CC-{abbrev}-4.0",
            f"Creative Commons {full_name} 4.0 International License",
        )
        for abbrev, full_name in _CREATIVE_COMMONS.items()
    ),
    LicenseTemplate("CC0-1.0", "CC0 1.0 Universal Public Domain Dedication"),
    LicenseTemplate(
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    LicenseTemplate("LicenseRef-All-Rights-Reserved", "All rights reserved."),
)
