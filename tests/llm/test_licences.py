"""Licence notices in other words than the templates', and what only looks like them.  All are made up for the test."""

import pytest

from vitrine.llm import licenses

VARIED = [
    ("This project is released under the terms of the MIT License", {"MIT"}),
    ("Distributed under the Apache License 2.0", {"Apache-2.0"}),
    ("GNU General Public License v3.0", {"GPL-3.0"}),
    ("You may use this file under the GPLv2 license.", {"GPL-2.0"}),
    ("code is available under the MIT license, see LICENSE for details", {"MIT"}),
    ("Dual licensed under MIT or Apache-2.0.", {"MIT", "Apache-2.0"}),
    ("The text is available under a Creative Commons Attribution-NonCommercial 4.0 International License.",
     {"CC-BY-NC-4.0"}),
    ("Photos by Ana, licensed CC BY-SA 4.0", {"CC-BY-SA-4.0"}),
    ("The library is covered by the GNU Lesser General Public License, version 3", {"LGPL-3.0"}),
    ("the terms of the GNU Affero General Public License as published, either version 3 of the License", {"AGPL-3.0"}),
    ("Use of this source code is governed by a BSD-style license.", {"BSD"}),
    ("subject to the Mozilla Public License 2.0", {"MPL-2.0"}),
    ("Copyright 2021 Example. All Rights Reserved.", {"Proprietary"}),
    ("Permission is hereby granted, free of charge, to any person getting a copy of this software and associated "
     "documentation files, to deal in the Software without restriction", {"MIT"}),
]
OTHERS = [
    "Licensed under the Apache License, Version 3.0.", "A fishing licence costs little.", "He lost his driving license.",
    "Licensed under CC BY 3.0.", "The table was reserved for 4.", "Permission was denied twice by the council.",
    "MIT researchers met Apache pilots.", "GNU Free Documentation License", "a license to kill by 2.0 agents",
]


@pytest.mark.parametrize("text, expected", VARIED)
def test_varied_notices_are_found(text, expected):
    assert {name for _, name, *_ in licenses.licences_of(f"Some words first.\n{text}\nAnd more follows.")} == expected


@pytest.mark.parametrize("text", OTHERS)
def test_other_texts_have_no_licence(text):
    assert not list(licenses.licences_of(f"Some words first. {text} And more follows."))
