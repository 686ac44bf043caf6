"""Default catalogue of licence texts and digests. Use ``read_catalogue`` to load one from files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from textlens.functions.columns import array_literal

# The published texts of short licences, and the standard notices of long ones.
MIT = """\
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

ISC = """\
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear
in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""

BSD_CONDITIONS = """\
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
"""

BSD_NO_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""

BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

APACHE_NOTICE = """\
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""

GPL_3_NOTICE = """\
This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version 3 of the
License, or (at your option) any later version.
"""

MPL_2_NOTICE = """\
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.
"""

LICENSE_TEXTS = (
    ("Apache-2.0", APACHE_NOTICE),
    ("Apache-2.0", APACHE_NOTICE.partition("\n\n")[0]),
    ("BSD-2-Clause", BSD_CONDITIONS + BSD_DISCLAIMER),
    ("BSD-3-Clause", BSD_CONDITIONS + BSD_NO_ENDORSEMENT + BSD_DISCLAIMER),
    ("GPL-3.0", GPL_3_NOTICE),
    ("ISC", ISC),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    ("MIT", MIT),
    ("MPL-2.0", MPL_2_NOTICE),
)

# The ``canonical_digest`` of each long licence's published text, in hex.
WHOLE_TEXT_DIGESTS = {
    "Apache-2.0": "0872d5f29249d3e6a555149f4cc2f8040b9bad1f1862746cf930bf8c9637b589",
    "Artistic-1.0-Perl": "0b2d9a8f02e70510bb78040ef79d0182a1ce0aeaffaab13a274e46e7ec26faa2",
    "CC0-1.0": "06e7a72726f77ea1bb6cde2266878eb83b45a3cff7fe529cb8d9b9f4a9e52188",
    "GFDL-1.2": "e74fc7b564a6a060b01406d178bf8047d1948e418c0afecc4a4f628b5e4110de",
    "GFDL-1.3": "af030cf9d06dc0fc02ed9b70a4be6da4b274e2fe946a622cc398a964015b5723",
    "GPL-1.0": "7322acc694eca8d3f7afe8d8217075356a4a367594faa308e0173f8548438a49",
    "GPL-2.0": "d7d70a5bb547336d490619ac3c6e599c9833a73adf9df81d04b5aeb2e780a43f",
    "GPL-3.0": "2fe58acda8859c9d9cf46f53ea713acce089c9fab234ea62bec59dbef9594004",
    "LGPL-2.0": "f62dd3f57d2677b01d5d16a02285206a89d25a40d1f8b41f48f3a27ff355ba62",
    "LGPL-2.1": "ceb95aaf1adefb337fe6c3450256bdb78f977c63191e58fd106b5090a34528fb",
    "LGPL-3.0": "9da940a5cdd0ef8c6da67bf24cbe851115f32bfcb87aa56b7dec93a85f943e6d",
    "MPL-1.1": "bc8c9b3acd20fb0f96ee31abb6bbca1cf1384ddc17f02bf59632d5ce77da42b9",
    "MPL-2.0": "5766bd7420add5715dfdc82f0be976cf7d75a468a2ed566cd62c1dd7c4990200",
}

# Digests of the text up to "END OF TERMS AND CONDITIONS", since many copies omit the appendix.
TERMS_DIGESTS = {
    "Apache-2.0": "dba2767b2e5a764d116e7d98d941ad962204cf737e77796bcb6113a606158fde",
    "GPL-1.0": "84ce413d19d34006463204be3fa00ed908ee82c70b815f9739e1e016462807d1",
    "GPL-2.0": "f9fc899c93bd744c70a0e48c2bc663cb904023ebd364b4db06be4be809ef7119",
    "GPL-3.0": "6cb36c69867724c4fbfe3314d04fae28caef34f601a4ec822ab1aab1637f447d",
    "LGPL-2.0": "4644167a2d957416bb15900d695d3797b4df4f8f93d2849e937cfd165c201f93",
    "LGPL-2.1": "2e855bfe5e2bed583db38779f30970fccea0c62ee2775519c3e95de135207c40",
}

# Aliases for each licence identifier, as used in titles and one-line statements.
LICENSE_NAMES = {
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "GNU AGPL v3"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0"),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License"),
    "CC-BY-4.0": ("Creative Commons Attribution 4.0 International License",),
    "CC-BY-NC-4.0": (
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-ND-4.0": (
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU GPL v2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU GPL v3"),
    "ISC": ("ISC License",),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "GNU LGPL v3"),
    "MIT": ("MIT License", "MIT License (MIT)"),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0"),
}

STATEMENT_PREFIXES = (
    "Distributed under",
    "License:",
    "Licensed under",
    "Released under",
    "SPDX-License-Identifier:",
    "This project is licensed under",
    "This work is licensed under",
)


def build_default_catalogue(spark: SparkSession) -> DataFrame:
    """Build a catalogue of licence texts, with and without headings, and one-line statements.

    Long licences have a ``digest`` instead of a ``text``.
    """
    rows = [
        (license_id, f"{prefix} {article}{name}")
        for license_id, names in LICENSE_NAMES.items()
        for name in (license_id, *names)
        for prefix in STATEMENT_PREFIXES
        # Normalisation strips spaces, so "a GPL-3.0" would collide with "AGPL-3.0".
        for article in (("", "the ") if name == license_id else ("", "the ", "a "))
    ]
    for license_id, license_text in LICENSE_TEXTS:
        names = LICENSE_NAMES.get(license_id, ())
        for title in ("", *names, *(f"The {name}" for name in names)):
            rows.append((license_id, f"{title}\n{license_text}"))
            rows.append((license_id, f"{title}\nAll rights reserved.\n{license_text}"))
    digests = [*WHOLE_TEXT_DIGESTS.items(), *TERMS_DIGESTS.items()]
    return _entries(spark, rows, "text").unionByName(
        _entries(spark, digests, "digest"), allowMissingColumns=True
    )


def _entries(
    spark: SparkSession, pairs: list[tuple[str, str]], value_col: str
) -> DataFrame:
    entry = explode(array_literal(pairs, "array<string>")).alias("entry")
    entries = spark.range(1, numPartitions=1).select(entry)
    return entries.selectExpr("entry[0] AS license_id", f"entry[1] AS {value_col}")
