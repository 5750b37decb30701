"""Reference texts of common short licences and notices, and digests of long licences, keyed by SPDX identifier."""

from __future__ import annotations

from collections.abc import Iterator

MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""

BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""

BSD_THIRD_CONDITION = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""

BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
"""

GPL_GRANT = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later
version.
"""

MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

# Maps each licence to its body text and the optional titles that can precede it.
LICENSE_TEXTS = {
    "MIT": (MIT, ["MIT License", "The MIT License", "The MIT License (MIT)"]),
    "ISC": (ISC, ["ISC License", "The ISC License"]),
    "BSD-2-Clause": (BSD_CONDITIONS + BSD_DISCLAIMER, ["BSD 2-Clause License"]),
    "BSD-3-Clause": (
        BSD_CONDITIONS + BSD_THIRD_CONDITION + BSD_DISCLAIMER,
        ["BSD 3-Clause License"],
    ),
    "Apache-2.0": (APACHE_HEADER, []),
    "GPL-2.0-or-later": (GPL_GRANT.format(2), []),
    "GPL-3.0-or-later": (GPL_GRANT.format(3), []),
    "MPL-2.0": (MPL_HEADER, []),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
        [],
    ),
    "LicenseRef-All-Rights-Reserved": ("All rights reserved.", []),
}

# A one-line notice is one of these prefixes followed by a licence name.
NOTICE_PREFIXES = [
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
]
LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0"],
    "GPL-2.0-only": ["the GNU General Public License, version 2", "the GPLv2"],
    "GPL-3.0-only": ["the GNU General Public License, version 3", "the GPLv3"],
    "LGPL-3.0-only": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0-only": ["the GNU Affero General Public License, version 3"],
    "MPL-2.0": ["the Mozilla Public License, Version 2.0"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
    "CC-BY-4.0": [
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-SA-4.0": [
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC-BY-ND-4.0": [
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ],
}

# The `canonical_sha256` that `scan_licenses` computes for each published text. If an appendix follows the line
# "END OF TERMS AND CONDITIONS", the second digest covers the text through that line and the third stops before it.
LONG_LICENSE_DIGESTS = {
    "Apache-2.0": [
        "80c444e4d07e17de052f9f31516cdcacb8bd04f14ba98fd4b0b1ec0116d6411f",
        "aeb8b06f9817e0ca635acc8242d0d2c7c68a33ab5f9926c854406ccb8cc60865",
        "0f291b72f4d589c1c36ca1e8f91867995439a0cf398b958ac5976f344d73e6bd",
    ],
    "Artistic-1.0-Perl": [
        "e1fa9a11cce5cc6214496f02833af373a6b77897fa3287b804c2488f505d058c"
    ],
    "CC0-1.0": ["6d9ec7bda41a11918fc74d2aa1a95e510eaa80f398b36e4e45d849857fba7eb2"],
    "GFDL-1.2-only": [
        "982a13d12e16a5bdf71909c247105d240dd69d5cf87c2b614bdf0f0b78a75e64"
    ],
    "GFDL-1.3-only": [
        "6383d57de5ad66278f73d143088cd1fef45f32f42490b1afa957d54c04c41446"
    ],
    "GPL-1.0-only": [
        "32aa9d8898cab6b0b2e0a2a056265b1bf811e32b0f7ef9ac6d5a16ef25b97754",
        "0bfda72425d4d18951679213413e15feb4740a4cc9cf06a7337bdb7441d84a42",
        "721ea204bf527d88cb99f43300abfdb6ef2bc0b385d35a31fdd0131a293a9d4e",
    ],
    "GPL-2.0-only": [
        "d66a325b63a9ce4dce79664fe81fd5d5b64d44d01f6b1ecc69cd3395eb2a297c",
        "fd809f3a3e138e7517a795941a4f995db4c78ed173fb4694c31b0c4a731ed2ef",
        "499c582cafe7a13e138b6b2dfb9973be740dd9d90ddc3a52465a3979245c4d94",
    ],
    "GPL-3.0-only": [
        "607ba63a6135f81943860517f2268331c735d98e29e463bd13f1a3eca03e46fb",
        "6cd21f354be4fef118d4dfaa680ba93b04466c69c27370a16aac757717bd1af1",
        "6ec8b208c8019faf6faf6a75ab3ce9ed89b927e31a96c1c2529642567159486e",
    ],
    "LGPL-2.0-only": [
        "2b0f1a2b8601d9e3761e8e4e1db59678c980eb788b758f7b09526c5225fb5a69",
        "e8a47805e660fe15883a2f63b5a69844db01eac0edfbc71f18c502e7b39a096f",
        "af5946a9dfce522968a58987a2eacbcfb2c40ffaced67f04138ef3b8440da0dc",
    ],
    "LGPL-2.1-only": [
        "b61efbb2efb681aa7531c7b78adb16fefcbe99ac9ae719e291577518b74e59ce",
        "5b9cc89898648686867772821390e938b57dc6e6d8779763ba96d45bf923f298",
        "2d0e20a281fbf5de2a25777e53f7935c45bf65918aef97742d86d1ab6d4956a0",
    ],
    "LGPL-3.0-only": [
        "3fd8c609ab9d50abd8cf8a51de58489cc08be69be96b0cae8e720ee4670ed12a"
    ],
    "MPL-1.1": ["e2d4329fdd2aacc3408b48d47f6ee9f16508fee76b7dfc7624147daf04da7cdf"],
    "MPL-2.0": ["d05246c8d8cf96a01c4e33130d16c948e64b69484bf559ee19784d6dd722a6c8"],
}


def iter_known_texts() -> Iterator[tuple[str, str]]:
    """Yield `(SPDX identifier, text)` for each licence body with and without a title, one-line notice and SPDX tag."""
    for spdx_id, (body, titles) in LICENSE_TEXTS.items():
        for title in ["", *titles]:
            yield spdx_id, f"{title}\n{body}"
    for spdx_id, names in LICENSE_NAMES.items():
        for prefix in NOTICE_PREFIXES:
            yield from ((spdx_id, f"{prefix} {name}.") for name in names)
    for spdx_id in LICENSE_TEXTS | LICENSE_NAMES:
        yield spdx_id, f"SPDX-License-Identifier: {spdx_id}"
