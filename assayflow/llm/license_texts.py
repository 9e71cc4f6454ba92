"""Texts of well-known licences and of the notices that refer to them, as published.

Names are SPDX identifiers.  What follows a slash tells apart several texts of one licence.
Long texts lie in ``license_files``, one file per licence.
"""

from importlib.resources import files

_AS_IS = """
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC_AS_IS = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""

_BSD_TWO = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""

_BSD_THIRD = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""

_BSD_AS_IS = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
""" + _AS_IS

LICENSES = {
    "MIT": _MIT,
    "MIT/titled": "MIT License\n" + _MIT,
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""" + _ISC_AS_IS,
    "0BSD": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted.""" + _ISC_AS_IS,
    "BSD-2-Clause": _BSD_TWO + _BSD_AS_IS,
    "BSD-3-Clause": _BSD_TWO + _BSD_THIRD + _BSD_AS_IS,
    "Apache-2.0/notice": "Licensed under the Apache License, Version 2.0.",
    "MIT/notice": "Released under the MIT License.",
    "MIT/short notice": "Licensed under the MIT License.",
    "GPL-3.0/notice": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-3.0/short notice": "Licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0/notice": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0/notice": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0/notice": "Licensed under CC BY-SA 4.0.",
}

_TITLES = {
    "MIT": ("The MIT License", "The MIT License (MIT)", "MIT License (MIT)"),
    "ISC": ("ISC License", "The ISC License", "ISC License (ISC)"),
    "0BSD": ("BSD Zero Clause License", "Zero-Clause BSD", "Zero-Clause BSD License"),
    "BSD-2-Clause": ("BSD 2-Clause License", "The 2-Clause BSD License", 'BSD 2-Clause "Simplified" License'),
    "BSD-3-Clause": ("BSD 3-Clause License", "The 3-Clause BSD License", 'BSD 3-Clause "New" or "Revised" License'),
}
LICENSES |= {f"{name}/{title}": f"{title}\n{LICENSES[name]}" for name, titles in _TITLES.items() for title in titles}

_END = "END OF TERMS AND CONDITIONS"
for _file in files(__package__).joinpath("license_files").iterdir():
    _name, _text = _file.name.removesuffix(".txt"), _file.read_text("utf-8")
    LICENSES[_name] = _text
    if _END in _text:  # what follows only explains how to apply the licence, and is often left out
        LICENSES[f"{_name}/terms"] = _text[:_text.index(_END)]
        LICENSES[f"{_name}/terms and end"] = _text[:_text.index(_END)] + _END

_NAMES = {
    "MIT": ["MIT License"], "ISC": ["ISC License"], "BSD-2-Clause": ["BSD 2-Clause License"], "BSD-3-Clause": ["BSD 3-Clause License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"], "CC0-1.0": ["CC0 1.0"],
}
for _short, _long, _versions in (("GPL", "GNU General Public License", ("1.0", "2.0", "3.0")),
                                 ("LGPL", "GNU Lesser General Public License", ("2.1", "3.0")),
                                 ("LGPL", "GNU Library General Public License", ("2.0",)),
                                 ("GFDL", "GNU Free Documentation License", ("1.2", "1.3")),
                                 ("MPL", "Mozilla Public License", ("1.1", "2.0"))):
    for _version in _versions:
        _NAMES[f"{_short}-{_version}"] = [f"{_long}{link}{v}" for link in (", version ", " v", " ")
                                          for v in {_version, _version.removesuffix(".0")}]
for _kind, _long in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
                     ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                     ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")):
    _NAMES[f"CC-{_kind}-4.0"] = [f"CC {_kind} 4.0", f"Creative Commons {_long} 4.0 International License"]
LICENSES |= {f"{name}/{start} under {the}{long}": f"{start} under {the}{long}."
             for name, longs in _NAMES.items() for long in longs for the in ("", "the ", "a ")
             for start in ("Licensed", "Released", "Distributed", "This work is licensed", "This project is licensed", "This software is licensed")}
