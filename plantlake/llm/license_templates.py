"""Text templates for detecting licence statements."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A licence text pattern, with required key phrases in square brackets.

    Key phrases must match at the same relative word offsets. Other words are optional and only
    increase the score. Matching ignores case and punctuation.
    """

    label: str
    wording: str


# Short statements that identify a licence on their own.
BASE_TEMPLATES = (
    Template("mit", "[under the MIT License]"),
    Template("apache-2", "[Apache License, Version 2]"),
    Template("cc-by-nc", "[CC BY-NC]"),
)

# Excerpts from licence texts and standard notices.
NOTICE_TEMPLATES = (
    Template("agpl-3", "under the [GNU Affero General Public License, version 3]"),
    Template(
        "agpl-3",
        "under the terms of the [GNU Affero General Public License] as published by the Free "
        "Software Foundation, either [version 3] of the License",
    ),
    Template("all-rights-reserved", "[All rights reserved]"),
    Template(
        "apache-2",
        "You may obtain a copy of the License at http://www.[apache.org/licenses/LICENSE-2.0]",
    ),
    Template(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, "
        "[are permitted] provided that the following conditions are met",
    ),
    Template("bsl-1", "Distributed under the [Boost Software License, Version 1].0"),
    Template("cc-by", "licensed under [CC BY 4.0]"),
    Template(
        "cc-by",
        "licensed under a [Creative Commons Attribution 4.0] International License",
    ),
    Template(
        "cc-by-nc", "licensed under a [Creative Commons Attribution-NonCommercial]"
    ),
    Template("cc-by-nd", "licensed under [CC BY-ND]"),
    Template("cc-by-sa", "licensed under [CC BY-SA]"),
    Template("cc-by-sa", "licensed under a [Creative Commons Attribution-ShareAlike]"),
    Template("cc0", "[CC0 1.0] Universal Public Domain Dedication"),
    *(
        Template(f"gpl-{version}", wording)
        for version in (2, 3)
        for wording in (
            f"licensed under the [GNU General Public License, version {version}]",
            "under the terms of the [GNU General Public License] as published by the Free "
            f"Software Foundation, either [version {version}] of the License",
        )
    ),
    Template(
        "isc",
        "[Permission to use, copy, modify, and/or distribute] this software for any purpose "
        "[with or without fee] is hereby granted",
    ),
    Template("lgpl", "under the terms of the [GNU Lesser General Public License]"),
    Template(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), [to deal in the Software] '
        "without restriction",
    ),
    Template("mpl-2", "subject to the terms of the [Mozilla Public License, v. 2].0"),
    Template("mpl-2", "[Mozilla Public License Version 2].0"),
    Template(
        "unlicense", "[free and unencumbered software] released into the public domain"
    ),
)

# Maps each label to its SPDX licence identifier.
SPDX_IDENTIFIERS = {
    "agpl-3": "AGPL-3.0",
    "apache-2": "Apache-2.0",
    "bsd": "BSD",
    "gpl-2": "GPL-2.0",
    "gpl-3": "GPL-3.0",
    "isc": "ISC",
    "lgpl": "LGPL",
    "mit": "MIT",
    "mpl-2": "MPL-2.0",
}

TEMPLATES = (
    *BASE_TEMPLATES,
    *NOTICE_TEMPLATES,
    *(
        Template(label, f"[SPDX-License-Identifier: {identifier}]")
        for label, identifier in SPDX_IDENTIFIERS.items()
    ),
)
