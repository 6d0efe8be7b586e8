"""Known licence texts and notices, as published, by SPDX identifier.

Long texts lie in ``published_licences``, one file for each. Notices are the paragraphs that
licences ask for in source files, and the sentences that name a licence in the usual words.
"""

from __future__ import annotations

import os
import re
from itertools import product

_BSD_START = """Redistribution and use in source and binary forms, with or without modification,
are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided
with the distribution.
"""

_BSD_END = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS
OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY
AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
POSSIBILITY OF SUCH DAMAGE.
"""

LICENCES = [
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with
or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE
OF THIS SOFTWARE."""),
    ("BSD-2-Clause", _BSD_START + _BSD_END),
    ("BSD-3-Clause", _BSD_START + """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
""" + _BSD_END),
]

FOLDER = os.path.join(os.path.dirname(os.path.abspath(__file__)), "published_licences")
# From here on a text tells how to apply it; many copies end before.
_HOW_TO_APPLY = re.compile(r"^[ \t]*((appendix|addendum): )?how to (apply|use) th|^exhibit a -", re.I | re.M)

# Names that tell the licence even without words around them.
NAMES = {
    "MIT": ["MIT License", "Expat License"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License",
                     'BSD 2-Clause "Simplified" License'],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License",
                     "Revised BSD License", 'BSD 3-Clause "New" or "Revised" License'],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0 License",
                   "Apache Software License 2.0", "Apache Software License, Version 2.0"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0",
                "MPL 2.0 License"],
    "MPL-1.1": ["Mozilla Public License, version 1.1", "Mozilla Public License 1.1", "MPL 1.1 License"],
    "CC0-1.0": ["CC0 1.0 Universal", "Creative Commons CC0 1.0 Universal", "CC0 1.0 License", "Creative Commons Zero v1.0 Universal",
                "CC0 1.0 Universal Public Domain Dedication"],
}
# Short names, known only in a sentence that speaks of a licence.
SHORT = {"MIT": ["MIT"], "ISC": ["ISC"], "Apache-2.0": ["Apache 2.0"], "MPL-2.0": ["MPL 2.0"], "MPL-1.1": ["MPL 1.1"],
         "CC0-1.0": ["CC0", "CC0 1.0"], "BSD-2-Clause": ["BSD 2-Clause"], "BSD-3-Clause": ["BSD 3-Clause"]}

for _id, _long, _versions in [
        ("GPL", "General Public License", ["1.0", "2.0", "3.0"]), ("AGPL", "Affero General Public License", ["3.0"]),
        ("LGPL", "Lesser General Public License", ["2.1", "3.0"]), ("LGPL", "Library General Public License", ["2.0"]),
        ("GFDL", "Free Documentation License", ["1.2", "1.3"])]:
    for _version in _versions:
        _said = {_version, _version.removesuffix(".0")}
        for _end, _more in [("only", [""]), ("or-later", [" or later", " or any later version", ", or (at your option) any later version"])]:
            _key = f"{_id}-{_version}-{_end}"
            NAMES.setdefault(_key, []).extend(
                f"{gnu}{_long}{v}{said}{more}" for gnu, v, said, more in product(
                    ["GNU ", ""], [", version ", " v", " "], _said, _more))
            SHORT.setdefault(_key, [_key]).extend(
                f"{gnu}{_id}{v}{said}{more}" for gnu, v, said, more in product(["GNU ", ""], [" version ", " v", "v", " "], _said, _more))

for (_id, _long), _version in product([
        ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
        ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")], ["2.0", "2.5", "3.0", "4.0"]):
    _scope = "International" if _version == "4.0" else "Unported" if _version == "3.0" else "Generic"
    _full = [f"Creative Commons {_long} {_version}", f"Creative Commons {_long} {_version} {_scope}"]
    NAMES[f"CC-{_id}-{_version}"] = [f"{n} License" for n in [*_full, f"CC {_id} {_version}"]]
    SHORT[f"CC-{_id}-{_version}"] = [*_full, f"CC {_id} {_version}"]

_GNU_NOTICE = """This {what} is free software{stop} you can redistribute it and/or modify it under the terms of the
GNU {name} as published by the Free Software Foundation{stop} either version {version} of the License, or
(at your option) any later version."""

NOTICES = [
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
except in compliance with the License. You may obtain a copy of the License at"""),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0"""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    ("CC0-1.0", """To the extent possible under law, the author(s) have dedicated all copyright and related and
neighboring rights to this software to the public domain worldwide. This software is distributed without any warranty."""),
    *((f"{short}-{version if '.' in version else version + '.0'}-or-later",
       _GNU_NOTICE.format(what=what, stop=stop, name=name, version=version))
      for (short, name, versions), what, stop in product([
          ("GPL", "General Public License", ["2", "3"]), ("AGPL", "Affero General Public License", ["3"]),
          ("LGPL", "Lesser General Public License", ["2.1", "3"]), ("LGPL", "Library General Public License", ["2"])],
          ["program", "library", "software", "file"], [":"])
      for version in versions),
]


def sentences() -> list[tuple[str, str]]:
    """Lines that name a licence. 'Licensed under' stands for all wordings that the canonical form equates with it."""
    out = []
    for licence, names in NAMES.items():
        out += [(licence, start + name) for start, name in product(["", "the "], names)]
        out += [(licence, start + name) for start, name in product(
            ["Licensed under ", "License: ", "SPDX-License-Identifier: "], [licence, *names, *SHORT[licence]])]
    return out


def texts() -> list[tuple[str, str]]:
    """Full texts, with and without the titles and appendices that copies come with."""
    out = []
    for licence, text in LICENCES:
        names = ["License", *NAMES[licence], *(f"{n} ({s})" for n, s in product(NAMES[licence], SHORT[licence]))]
        titles = ["", *names, *(f"The {n}" for n in names)]
        # The conditions of BSD texts come numbered or with bullets.
        bodies = {text, re.sub(r"^\d\. ", "* ", text, flags=re.M)}
        out += [(licence, f"{title}\n\n{body}") for title, body in product(titles, sorted(bodies))]
    for file in sorted(os.listdir(FOLDER)):
        with open(os.path.join(FOLDER, file), encoding="utf-8") as f:
            text = f.read()
        end = _HOW_TO_APPLY.search(text)
        out += [(file.removesuffix(".txt"), part) for part in ([text, text[:end.start()]] if end else [text])]
    return out


def known_texts() -> list[tuple[str, str]]:
    """All known texts and notices as (licence, text)."""
    return texts() + NOTICES + sentences()
