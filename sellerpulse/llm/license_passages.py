"""Passages by which headers and licence files name their licence."""

from __future__ import annotations

from collections import defaultdict

#: How a file says that a licence applies to it.
_PHRASES = ("Licensed under {}", "Released under {}", "Distributed under {}", "Available under {}", "Published under {}",
            "under the terms of {}", "subject to the terms of {}", "governed by {}")
_NAMES = {
    "0BSD": ["the Zero-Clause BSD License", "the 0BSD License"],
    "BSD": ["the BSD License", "a BSD-style license"],
    "ISC": ["the ISC License"],
    "MIT": ["the MIT License", "an MIT-style license"],
    "Unlicense": ["the Unlicense"],
    "WTFPL": ["the WTFPL"],
    "Zlib": ["the zlib License"],
    "CC0-1.0": ["CC0 1.0", "the Creative Commons CC0 1.0 Universal License"],
    "CDDL": ["the Common Development and Distribution License", "the CDDL"],
} | {f"BSD-{n}-Clause": [f"the BSD {n}-Clause License", f"the {n}-Clause BSD License"] for n in "234"}
#: Licences that have versions: short name, long name, versions.
_VERSIONED = [
    ("AGPL", "GNU Affero General Public License", ["3.0"]),
    ("Apache", "Apache License", ["1.1", "2.0"]),
    ("Artistic", "Artistic License", ["1.0", "2.0"]),
    ("BSL", "Boost Software License", ["1.0"]),
    ("CDDL", "Common Development and Distribution License", ["1.0", "1.1"]),
    ("EPL", "Eclipse Public License", ["1.0", "2.0"]),
    ("EUPL", "European Union Public License", ["1.1", "1.2"]),
    ("GFDL", "GNU Free Documentation License", ["1.1", "1.2", "1.3"]),
    ("GPL", "GNU General Public License", ["1.0", "2.0", "3.0"]),
    ("LGPL", "GNU Lesser General Public License", ["2.0", "2.1", "3.0"]),
    ("LGPL", "GNU Library General Public License", ["2.0"]),
    ("MPL", "Mozilla Public License", ["1.0", "1.1", "2.0"]),
    ("OFL", "SIL Open Font License", ["1.0", "1.1"]),
]
_CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
                     "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                     "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
#: Sentences of the licences themselves, and titles of their files.
_TEXTS = {
    "AGPL-3.0": ["GNU Affero General Public License Version 3, 19 November 2007"],
    "Apache-1.1": ["The Apache Software License, Version 1.1",
                   "products derived from this software may not be called \"Apache\", nor may \"Apache\" appear in their name"],
    "Apache-2.0": ["Apache License Version 2.0, January 2004"],
    "Artistic-1.0": ["The \"Artistic License\" Preamble The intent of this document is to state the conditions"],
    "Artistic-2.0": ["The Artistic License 2.0 Copyright (c) 2000-2006, The Perl Foundation"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "BSD-2-Clause": ["provided with the distribution. This software is provided by the copyright holders and contributors "
                     "\"as is\" and any express or implied warranties"],
    "BSD-3-Clause": ["be used to endorse or promote products derived from this software without specific prior written permission"],
    "BSD-4-Clause": ["All advertising materials mentioning features or use of this software must display the following "
                     "acknowledgement: This product includes software developed by"],
    "BSL-1.0": ["Boost Software License - Version 1.0 - August 17th, 2003"],
    "CC0-1.0": ["Creative Commons Legal Code CC0 1.0 Universal", "CC0 1.0 Universal Creative Commons"],
    "EPL-1.0": ["Eclipse Public License - v 1.0 The accompanying program"],
    "EPL-2.0": ["Eclipse Public License - v 2.0 The accompanying program"],
    "GPL-1.0": ["GNU General Public License Version 1, February 1989"],
    "GPL-2.0": ["GNU General Public License Version 2, June 1991"],
    "GPL-3.0": ["GNU General Public License Version 3, 29 June 2007"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice"],
    "LGPL-2.0": ["GNU Library General Public License Version 2, June 1991"],
    "LGPL-2.1": ["GNU Lesser General Public License Version 2.1, February 1999"],
    "LGPL-3.0": ["GNU Lesser General Public License Version 3, 29 June 2007"],
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "MPL-1.1": ["The contents of this file are subject to the Mozilla Public License Version 1.1"],
    "MPL-2.0": ["Mozilla Public License Version 2.0 1. Definitions", "Mozilla Public License, version 2.0 1. Definitions"],
    "OFL-1.1": ["SIL Open Font License Version 1.1 - 26 February 2007"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
    "WTFPL": ["Do what the fuck you want to public license"],
    "Zlib": ["In no event will the authors be held liable for any damages arising from the use of this software"],
}
#: Besides words with digits, those that tell licences and their variants apart.
TELLING = frozenset(
    b"affero agpl apache artistic boost bsd cc cddl clause creative distribution documentation eclipse epl eupl european gfdl "
    b"gnu gpl isc lesser lgpl library mit mozilla mpl nc nd noncommercial noderivatives noderivs ofl sa sharealike sil unlicense "
    b"wtfpl zlib".split())


def _passages() -> dict[str, list[str]]:
    names = defaultdict(list, {name: list(texts) for name, texts in _NAMES.items()})
    out = defaultdict(list, {name: list(texts) for name, texts in _TEXTS.items()})
    for short, long, versions in _VERSIONED:
        names[short] += [f"the {long}", f"the {short} License", f"the {short}"]
        for version in versions:
            for v in {version, version.removesuffix(".0")}:
                names[f"{short}-{version}"] += [
                    f"the {long}, version {v}", f"the {long} v{v}", f"the {long}, v. {v}", f"the {long} {v}",
                    f"version {v} of the {long}", f"the {short} version {v}", f"the {short} {v}", f"the {short} v{v}",
                    f"the {short}v{v}", f"the {short} {v} License"]
                if long.startswith("GNU"):
                    foundation = f"the {long} as published by the Free Software Foundation"
                    out[f"{short}-{version}"] += [f"{foundation}, either version {v} of the License", f"{foundation}, version {v}",
                                                  f"the {long}, version {v}, as published by the Free Software Foundation"]
    for short, long in _CREATIVE_COMMONS.items():
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            old = long.replace("NoDerivatives", "NoDerivs")
            names[f"CC-{short}-{version}"] += [f"CC {short} {version}"]
            out[f"CC-{short}-{version}"] += [f"Creative Commons {x} {version}" for x in {long, old}]
    for name, spoken in names.items():
        out[name] += [phrase.format(x) for x in spoken for phrase in _PHRASES]
    return {name: sorted(set(texts)) for name, texts in out.items()}


#: The passages of each licence, by its SPDX name; one that states no version has a name without it.
PASSAGES = _passages()
