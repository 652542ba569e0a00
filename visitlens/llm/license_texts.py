"""Wordings of common licences: names as in SPDX, each with its usual notices."""

BSD_CONDITIONS = """Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

BSD_WARRANTY = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO
EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

MIT_PERMISSION = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"""

#: Short name, full name and versions of the GNU licences for programs.
GNU = [
    ("GPL", "General", ["2.0", "3.0"]),
    ("LGPL", "Library General", ["2.0"]),
    ("LGPL", "Lesser General", ["2.1", "3.0"]),
    ("AGPL", "Affero General", ["3.0"]),
]

CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _gnu(name: str, version: str) -> list[str]:
    number = version.removesuffix(".0")
    return [
        f"This work is licensed under the GNU {name} Public License, version {number}.",
        f"""This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} Public
        License as published by the Free Software Foundation, either version {number} of the License, or (at your option) any later version.""",
        f"""This program is free software; you can redistribute it and/or modify it under the terms of the GNU {name} Public
        License version {number} as published by the Free Software Foundation.""",
    ]


def _creative_commons(parts: str, name: str, version: str, region: str) -> list[str]:
    return [
        f"Licensed under CC {parts} {version}.",
        f"This work is licensed under a Creative Commons {name} {version} {region} License.",
        f"Creative Commons {name} {version} {region}",
    ]


WORDINGS = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
        the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0""",
        """Apache License Version 2.0, January 2004 http://www.apache.org/licenses/
        TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION""",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "MIT License",
        "The MIT License (MIT)",
        MIT_PERMISSION,
        f"""{MIT_PERMISSION}, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
        THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
        WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
        COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
        ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    ],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License.",
        """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
        derived from this software without specific prior written permission.""",
        f"""{BSD_CONDITIONS} Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
        promote products derived from this software without specific prior written permission.""",
        f"""{BSD_CONDITIONS} Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
        promote products derived from this software without specific prior written permission. {BSD_WARRANTY}""",
    ],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License.", BSD_CONDITIONS, f"{BSD_CONDITIONS} {BSD_WARRANTY}"],
    "ISC": [
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
        provided that the above copyright notice and this permission notice appear in all copies."""
    ],
    "0BSD": [
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.
        THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE"""
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
    ],
    "MPL-1.1": [
        """The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not use this file
        except in compliance with the License."""
    ],
    "EPL-2.0": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License v. 2.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License v2.0",
        "Licensed under the Eclipse Public License, version 2.0.",
    ],
    "EPL-1.0": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0",
        "Licensed under the Eclipse Public License, version 1.0.",
    ],
    "EUPL-1.2": ["Licensed under the EUPL, Version 1.2", "Licensed under the European Union Public Licence, version 1.2."],
    "CDDL-1.0": [
        """The contents of this file are subject to the terms of the Common Development and Distribution License (the "License").
        You may not use this file except in compliance with the License."""
    ],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0."],
    "Artistic-2.0": ["Licensed under the Artistic License 2.0.", "under the terms of the Artistic License (2.0)."],
    "OFL-1.1": ["This Font Software is licensed under the SIL Open Font License, Version 1.1."],
    "MS-PL": ["Licensed under the Microsoft Public License (MS-PL)."],
    "Zlib": [
        "Licensed under the zlib License.",
        """Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it
        and redistribute it freely, subject to the following restrictions""",
    ],
    "PostgreSQL": [
        """Permission to use, copy, modify, and distribute this software and its documentation for any purpose, without fee, and
        without a written agreement is hereby granted"""
    ],
    "WTFPL": ["DO WHAT THE FUCK YOU WANT TO PUBLIC LICENSE"],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain.",
        "Released under the Unlicense.",
    ],
    "GFDL-1.3": [
        """Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation
        License, Version 1.3 or any later version published by the Free Software Foundation"""
    ],
    "ODbL-1.0": ["made available under the Open Database License: http://opendatacommons.org/licenses/odbl/1.0/"],
    "CC0-1.0": [
        "Licensed under CC0 1.0.",
        "This work is licensed under a Creative Commons CC0 1.0 Universal License.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    ],
    **{f"{short}-{version}": _gnu(name, version) for short, name, versions in GNU for version in versions},
    **{
        f"CC-{parts}-{version}": _creative_commons(parts, name, version, region)
        for parts, name in CREATIVE_COMMONS.items()
        for version, region in (("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic"))
    },
}
#: Versions of the GNU licences by the dates at the head of their whole texts.
GNU_HEADS = {
    "GPL-2.0": "GNU General Public License Version 2, June 1991",
    "GPL-3.0": "GNU General Public License Version 3, 29 June 2007",
    "LGPL-2.0": "GNU Library General Public License Version 2, June 1991",
    "LGPL-2.1": "GNU Lesser General Public License Version 2.1, February 1999",
    "LGPL-3.0": "GNU Lesser General Public License Version 3, 29 June 2007",
    "AGPL-3.0": "GNU Affero General Public License Version 3, 19 November 2007",
}
for _name, _head in GNU_HEADS.items():
    WORDINGS[_name].append(_head)
for _name, _texts in WORDINGS.items():
    _texts += [f"SPDX-License-Identifier: {_name}", f"License: {_name}"]
