"""Default templates for the licence scanner: public licence names and standard notices."""

# (label, phrase) pairs, where each phrase names a licence family.
LICENSE_NAMES = (
    ("gpl", "GNU General Public License"),
    ("apache", "Apache License"),
    ("cc-by", "CC BY"),
    ("mit", "MIT License"),
)

_MIT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions: The above copyright notice
    and this permission notice shall be included in all copies or substantial portions of the
    Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
    INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE
    AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
    DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
    OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_APACHE = """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
    in compliance with the License. You may obtain a copy of the License at
    http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
    writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
    WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
    specific language governing permissions and limitations under the License."""

_GNU = """
    is free software: you can redistribute it and/or modify it under the terms of the GNU {name}
    Public License as published by the Free Software Foundation, either version {version} of the
    License, or (at your option) any later version. This {work} is distributed in the hope that it
    will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY
    or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} Public License for more details."""

_BSD = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: 1. Redistributions of source code must retain
    the above copyright notice, this list of conditions and the following disclaimer. 2.
    Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution. {third_clause} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND
    CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
    IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."""

_NO_ENDORSEMENT_CLAUSE = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission."""

_ISC = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without
    fee is hereby granted, provided that the above copyright notice and this permission notice
    appear in all copies."""

_MPL = """
    This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
    of the MPL was not distributed with this file, You can obtain one at"""

_UNLICENSE = """
    This is free and unencumbered software released into the public domain. Anyone is free to copy,
    modify, publish, use, compile, sell, or distribute this software, either in source code form or
    as a compiled binary, for any purpose, commercial or non-commercial, and by any means."""

_GNU_LICENSES = (
    ("gpl-2.0", "General", "2", "program"),
    ("gpl-3.0", "General", "3", "program"),
    ("lgpl-2.1", "Lesser General", "2.1", "library"),
    ("lgpl-3.0", "Lesser General", "3", "library"),
    ("agpl-3.0", "Affero General", "3", "program"),
)
_CREATIVE_COMMONS_TERMS = (
    ("sa", "ShareAlike"),
    ("nd", "NoDerivatives"),
    ("nc", "NonCommercial"),
    ("nc-sa", "NonCommercial-ShareAlike"),
    ("nc-nd", "NonCommercial-NoDerivatives"),
)

_FULL_NOTICES = (
    ("mit", _MIT),
    ("apache-2.0", _APACHE),
    ("bsd-2-clause", _BSD.format(third_clause="")),
    ("bsd-3-clause", _BSD.format(third_clause=_NO_ENDORSEMENT_CLAUSE)),
    ("isc", _ISC),
    ("mpl-2.0", _MPL),
    ("unlicense", _UNLICENSE),
    *(
        (label, _GNU.format(name=name, version=version, work=work))
        for label, name, version, work in _GNU_LICENSES
    ),
)

# Full notices and one-line statements, labelled with lower-case SPDX identifiers where available.
NOTICES = (
    *_FULL_NOTICES,
    *((label, f"SPDX-License-Identifier: {label}") for label, _ in _FULL_NOTICES),
    *(
        (label, f"GNU {name} Public License, version {version}")
        for label, name, version, _ in _GNU_LICENSES
    ),
    *((f"cc-by-{code}", f"CC BY-{code}") for code, _ in _CREATIVE_COMMONS_TERMS),
    *(
        (f"cc-by-{code}", f"Creative Commons Attribution-{full_name}")
        for code, full_name in _CREATIVE_COMMONS_TERMS
    ),
    ("cc-by", "Creative Commons Attribution"),
    ("cc0-1.0", "CC0 1.0 Universal"),
    ("apache-2.0", "Apache License, Version 2.0"),
    ("mpl-2.0", "Mozilla Public License, Version 2.0"),
    ("all-rights-reserved", "All rights reserved"),
)
