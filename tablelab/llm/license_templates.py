"""Wordings by which texts state a license: texts, headers and short forms, with versions."""

from __future__ import annotations

import re

#: What stands before a license name that is too short to be looked up alone.
_BEFORE = ["licensed under", "released under", "distributed under", "available under", "published under",
           "provided under", "the terms of", "SPDX-License-Identifier:"]
_WORDS = 5

#: (identifier without version, names, versions)
_VERSIONED = [
    ("GPL", ["GNU General Public License", "GNU GPL", "GPL"], ["1.0", "2.0", "3.0"]),
    ("LGPL", ["GNU Lesser General Public License", "GNU Library General Public License", "GNU LGPL", "LGPL"],
     ["2.0", "2.1", "3.0"]),
    ("AGPL", ["GNU Affero General Public License", "GNU AGPL", "AGPL"], ["3.0"]),
    ("GFDL", ["GNU Free Documentation License", "GFDL"], ["1.1", "1.2", "1.3"]),
    ("Apache", ["Apache License", "Apache Software License", "Apache"], ["1.1", "2.0"]),
    ("MPL", ["Mozilla Public License", "MPL"], ["1.1", "2.0"]),
    ("EPL", ["Eclipse Public License", "EPL"], ["1.0", "2.0"]),
    ("EUPL", ["European Union Public Licence", "EUPL"], ["1.1", "1.2"]),
    ("CDDL", ["Common Development and Distribution License", "CDDL"], ["1.0", "1.1"]),
    ("Artistic", ["Artistic License"], ["1.0", "2.0"]),
    ("BSL", ["Boost Software License"], ["1.0"]),
    ("ODbL", ["Open Database License", "ODbL"], ["1.0"]),
    ("AFL", ["Academic Free License"], ["2.1", "3.0"]),
    ("PSF", ["PYTHON SOFTWARE FOUNDATION LICENSE", "PSF License"], ["2.0"]),
    ("OFL", ["SIL Open Font License"], ["1.1"]),
    ("CC0", ["CC0", "Creative Commons Zero"], ["1.0"]),
    *[
        (f"CC-{short}", [f"CC {short}", f"Creative Commons {long}"], ["1.0", "2.0", "2.5", "3.0", "4.0"])
        for short, long in [
            ("BY", "Attribution"),
            ("BY-SA", "Attribution-ShareAlike"),
            ("BY-ND", "Attribution-NoDerivatives"),
            ("BY-NC", "Attribution-NonCommercial"),
            ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
            ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
        ]
    ],
]
#: Licenses that are often given with all their later versions.
_OR_LATER = {"GPL", "LGPL", "AGPL", "GFDL"}
_UNVERSIONED = [
    ("MIT", ["MIT License", "MIT/X11 License", "Expat License"]),
    ("ISC", ["ISC License"]),
    ("BSD", ["BSD License"]),
    ("BSD-2-Clause", ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "BSD-2-Clause"]),
    ("BSD-3-Clause", ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "BSD-3-Clause"]),
    ("Zlib", ["zlib License", "zlib/libpng License"]),
    ("Unlicense", ["Unlicense License"]),
    ("MS-PL", ["Microsoft Public License"]),
    ("PostgreSQL", ["PostgreSQL License"]),
    ("WTFPL", ["Do What The Fuck You Want To Public License"]),
]

_GNU = (
    "you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free "
    "Software Foundation{} version {} of the License"
)
_LATER = ", or (at your option) any later version"
_BSD_2 = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met: 1. Redistributions of source code must retain the "
    "above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in "
    "binary form must reproduce the above copyright notice, this list of conditions and the following "
    "disclaimer in the documentation and/or other materials provided with the distribution."
)
_TEXTS = [
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
        "fee is hereby granted, provided that the above copyright notice and this permission notice appear "
        "in all copies.",
    ),
    (
        "0BSD",
        "with or without fee is hereby granted. THE SOFTWARE IS PROVIDED",
    ),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
        "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
        "sublicense, and/or sell copies of the Software",
    ),
    ("BSD-2-Clause", _BSD_2),
    (
        "BSD-3-Clause",
        _BSD_2 + " 3. Neither the name of the copyright holder nor the names of its contributors may be used "
        "to endorse or promote products derived from this software without specific prior written permission.",
    ),
    (
        "Zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial "
        "applications, and to alter it and redistribute it freely, subject to the following restrictions",
    ),
    (
        "BSL-1.0",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the "
        "software and accompanying documentation covered by this license",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, "
        "modify, publish, use, compile, sell, or distribute this software",
    ),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
    ("CC0-1.0", "CC0 1.0 Universal Public Domain Dedication"),
    (
        "Artistic-1.0",
        "The intent of this document is to state the conditions under which a Package may be copied, such that "
        "the Copyright Holder maintains some semblance of artistic control over the development of the package",
    ),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
]


def _short_forms(license: str, name: str, after: str = "") -> list[tuple[str, str]]:
    """The name alone if it is long enough to be looked up, or else after usual words."""

    def is_long(form: str) -> bool:
        return len(re.findall(r"[a-z0-9]+", form.lower())) >= _WORDS

    forms = [name] if is_long(name) else [f"{before} {the}{name}" for before in _BEFORE for the in ("", "the ")]
    return [(license, form + after) for form in dict.fromkeys([*forms, name]) if is_long(form + after)]


def templates() -> list[tuple[str, str]]:
    """(license, wording) pairs."""
    found = list(_TEXTS)
    for name, kind, versions in [
        ("GPL", "General Public License", ["1", "2", "3"]),
        ("LGPL", "Library General Public License", ["2"]),
        ("LGPL", "Lesser General Public License", ["2.1", "3"]),
        ("AGPL", "Affero General Public License", ["3"]),
    ]:
        for version in versions:
            full = version if "." in version else f"{version}.0"
            found.append((f"{name}-{full}-or-later", _GNU.format(kind, "; either", version) + _LATER))
            found.append((f"{name}-{full}-only", _GNU.format(kind, ";", version)))
    for license, names, versions in _VERSIONED:
        for name in names:
            for version in versions:
                numbers = [version, version[:-2]] if version.endswith(".0") else [version]
                for number in numbers:
                    for mark in (" ", " version ", " v", " v. ") + (("v",) if name.isupper() else ()):
                        form = f"{name}{mark}{number}"
                        found += _short_forms(f"{license}-{version}", form)
                        if license in _OR_LATER:
                            for later in (" or later", " or any later version"):
                                found += _short_forms(f"{license}-{version}-or-later", form, later)
    for license, names in _UNVERSIONED:
        for name in names:
            found += _short_forms(license, name)
    # Wordings that differ in case and punctuation only are the same.
    return list({(license, *re.findall(r"[a-z0-9]+", text.lower())): (license, text) for license, text in found}.values())
