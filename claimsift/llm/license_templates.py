"""Templates for licence notice detection."""

import re
from dataclasses import dataclass

from claimsift.llm.text import TERM_PATTERN


def _tokenize(text: str) -> list[str]:
    return re.findall(TERM_PATTERN, text.encode().lower().decode())


@dataclass(frozen=True)
class Template:
    """A text template that identifies the licence ``label``.

    Square brackets mark key phrases, which must match verbatim near their expected offsets; the
    rest is fuzzy-matched. A template without brackets is *exact* and must match in full.
    """

    label: str
    wording: str

    def __post_init__(self):
        if not all(length for _, length in self.key_phrases):
            raise ValueError(f"a wording or key phrase of {self.label} has no words")

    @property
    def terms(self) -> list[str]:
        return _tokenize(self.wording)

    @property
    def is_exact(self) -> bool:
        return "[" not in self.wording

    @property
    def key_phrases(self) -> list[tuple[int, int]]:
        """The offset and length, in words, of each key phrase."""
        spans = [
            (len(_tokenize(self.wording[: phrase.start()])), len(_tokenize(phrase[1])))
            for phrase in re.finditer(r"\[(.*?)\]", self.wording)
        ]
        return spans or [(0, len(self.terms))]


# Every occurrence of these phrases is counted.
BASE_PHRASES = (
    Template("mit", "under the MIT license"),
    Template("apache-2", "Apache License, Version 2"),
    Template("cc-by-nc", "CC BY-NC"),
)

# Names of common licences and the opening words of their standard notices.
NOTICES = (
    Template("agpl-3", "GNU Affero General Public License"),
    Template("all-rights-reserved", "All rights reserved"),
    Template("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    Template(
        "bsd",
        "[Redistribution and use] in [source and binary forms], with or without modification, "
        "[are permitted] provided that the following conditions are met",
    ),
    Template("cc-by", "CC BY 4.0"),
    Template("cc-by", "Creative Commons Attribution 4.0"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0", "CC0 1.0"),
    *(
        Template(label, wording)
        for label, name, version in (
            ("gpl-2", "GNU General Public License", "2"),
            ("gpl-3", "GNU General Public License", "3"),
            ("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
            ("lgpl-3", "GNU Lesser General Public License", "3"),
        )
        for wording in (
            f"{name}, version {version}",
            f"SPDX-License-Identifier: {label}",
            f"you can redistribute it and/or modify it under the terms of the [{name}] as "
            f"published by the Free Software Foundation, either [version {version}] of the License",
        )
    ),
    Template(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose "
        "[with or without fee is hereby granted]",
    ),
    Template("mit", "SPDX-License-Identifier: MIT"),
    Template(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "[without restriction]",
    ),
    Template("mpl-2", "Mozilla Public License, version 2.0"),
    Template(
        "mpl-2",
        "This Source Code Form is subject to the terms of the [Mozilla Public License], v. [2.0]",
    ),
    Template(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
)

TEMPLATES = (*BASE_PHRASES, *NOTICES)
