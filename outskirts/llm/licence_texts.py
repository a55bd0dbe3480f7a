"""Supported licence families, their templates, and synthetic training paragraphs generated from them."""

from collections.abc import Iterator
from itertools import cycle, product

UNKNOWN = "unknown"

# Names used for each family in licence notices.
_NAMES = {
    "mit": ["MIT License", "Expat License", "License: MIT", "License-Identifier: MIT"],
    "apache": [
        "Apache License",
        "Apache License, Version 2.0",
        "Apache-2.0",
        "Apache Software License",
    ],
    "bsd": ["BSD License", "BSD-2-Clause", "BSD 3-Clause License", "BSD-style license"],
    "isc": ["ISC License", "License: ISC", "License-Identifier: ISC"],
    "mpl": [
        "Mozilla Public License",
        "Mozilla Public License, version 2.0",
        "MPL-2.0",
        "MPL 1.1",
    ],
    "gpl": [
        "GNU General Public License",
        "GNU GPL",
        "GPL-2.0",
        "GPL-3.0",
        "GPLv2",
        "GPLv3",
    ],
    "lgpl": [
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "LGPL-2.1",
        "LGPL-3.0",
    ],
    "agpl": ["GNU Affero General Public License", "GNU AGPL", "AGPL-3.0", "AGPLv3"],
    "public-domain": [
        "CC0 1.0",
        "Creative Commons Zero",
        "The Unlicense",
        "Public Domain Dedication",
    ],
}

# Creative Commons conditions beyond attribution, as abbreviated suffix -> full suffix for each family.
_CREATIVE_COMMONS = {
    "cc-by": {"": ""},
    "cc-by-sa": {"-SA": "-ShareAlike"},
    "cc-by-nd": {"-ND": "-NoDerivatives"},
    "cc-by-nc": {
        "-NC": "-NonCommercial",
        "-NC-SA": "-NonCommercial-ShareAlike",
        "-NC-ND": "-NonCommercial-NoDerivatives",
    },
}
_NAMES |= {
    family: [
        name
        for short, long in suffixes.items()
        for name in (f"CC BY{short}", f"Creative Commons Attribution{long}")
    ]
    for family, suffixes in _CREATIVE_COMMONS.items()
}

# The opening text of each family's standard grant or notice.
_GRANTS = {
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files"
    ],
    "apache": [
        "you may not use this file except in compliance with the License. You may obtain a copy of the License"
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met"
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted"
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License"
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain",
        "dedicated to the public domain",
        "released into the public domain",
    ],
    "proprietary": [
        "All rights reserved",
        "Proprietary and confidential",
        "No part of this publication may be reproduced",
        "Unauthorized copying of this file, via any medium, is strictly prohibited",
    ],
}

TEMPLATES = {
    family: _NAMES.get(family, []) + _GRANTS.get(family, [])
    for family in _NAMES | _GRANTS
}

# Format strings for common boilerplate around a licence name (_NOTICES) or a grant (_SENTENCE_FORMATS).
_NOTICES = [
    "{}",
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under the {}.",
    "This work is licensed under a {} 4.0 International License.",
    "Distributed under the terms of the {}, version 3.",
    "Content is available under {} 4.0 unless otherwise noted.",
    "Use of this source code is governed by the {} that can be found in the LICENSE file.",
    "Copyright (c) the authors. All rights reserved. Published under the {}.",
    "This program is free software: you can redistribute it and/or modify it under the terms of the {}, either"
    " version 2 of the License, or (at your option) any later version.",
]
_SENTENCE_FORMATS = [
    "{}.",
    "Copyright (c) the authors. {}.",
    "Copyright the publisher. {}.",
    "This work: {}.",
    "Note. {}.",
]

# Hard negatives: made-up names and sentences that only resemble a notice from a known family.
_UNLISTED_NAMES = [
    "Example License",
    "Acme Public License",
    "Sample Software License",
    "General Terms",
    "same license",
]
_NEGATIVE_EXAMPLES = [
    "She lost her driving license and had to take the test again.",
    "The professor at MIT published the results of this work in the spring.",
    "An Apache helicopter was seen over the hills to the north of the town.",
    "The general public is not permitted to use the lesser of the two gates.",
    "All seats in the front row are reserved, and all children have equal rights.",
    "He was released under the conditions that the court had set.",
    "Version 2.0 of the program is available free of charge to any person who asks.",
    "The domain was sold to a public company for a fee.",
    "A gnu is an antelope, and BSD is a family of operating systems.",
    "Please cc the creative team on the note, and send a copy by Friday.",
    "Mozilla makes a browser that you can use with or without an account.",
    "Permission to build on the commons was granted by the council.",
    "It is not known who wrote this file, or for what purpose.",
]


def example_paragraphs() -> Iterator[tuple[str, str]]:
    """Yield ``(text, family)`` training examples.

    Each name and grant is rendered in each of its formats, both alone and after a distractor sentence. The distractors
    are also yielded singly and in pairs, labelled ``UNKNOWN``.
    """
    distractors = cycle(_NEGATIVE_EXAMPLES)
    for phrases_by_family, formats in (
        (_NAMES | {UNKNOWN: _UNLISTED_NAMES}, _NOTICES),
        (_GRANTS, _SENTENCE_FORMATS),
    ):
        for family, phrases in phrases_by_family.items():
            for phrase, fmt in product(phrases, formats):
                yield fmt.format(phrase), family
                yield f"{next(distractors)} {fmt.format(phrase)}", family
    for first, second in product(_NEGATIVE_EXAMPLES, ["", *_NEGATIVE_EXAMPLES]):
        yield f"{first} {second}", UNKNOWN
