"""Default templates for the licence scanner."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product


@dataclass(frozen=True)
class Template:
    """A licence text to match and the label to report for it.

    A phrase is reported wherever it matches exactly. A name must also match exactly, since one extra word could mean
    a different licence, and is dropped if a better finding overlaps it. All other templates allow fuzzy matches.
    """

    label: str
    text: str
    is_phrase: bool = False
    is_name: bool = False


# Short phrases that name a licence.
PHRASES = (
    Template("mit", "under the MIT License", is_phrase=True),
    Template("apache-2", "Apache License, Version 2", is_phrase=True),
    Template("cc-by-nc", "CC BY-NC", is_phrase=True),
)

# GNU licence labels, keyed by the word that distinguishes each variant.
GNU_KINDS = {"": "gpl", "Lesser": "lgpl", "Library": "lgpl", "Affero": "agpl"}

# The standard notices and opening grants of common licences.
NOTICES = (
    Template(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions""",
    ),
    Template(
        "apache-2",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    ),
    Template(
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met: Redistributions of source code must retain the above copyright notice, this
        list of conditions and the following disclaimer.""",
    ),
    Template(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    Template(
        "mpl-2",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at""",
    ),
    *(
        Template(
            label,
            f"""is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} General
            Public License as published by the Free Software Foundation""",
        )
        for kind, label in GNU_KINDS.items()
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    Template("all-rights-reserved", "All rights reserved."),
)

# Label suffixes for each spelling of the Creative Commons conditions.
CC_COMMERCIAL_SUFFIXES = {"": "", "NonCommercial": "-nc", "Non-Commercial": "-nc"}
CC_ADAPTATION_SUFFIXES = {
    "": "",
    "ShareAlike": "-sa",
    "Share-Alike": "-sa",
    "NoDerivatives": "-nd",
    "No-Derivatives": "-nd",
    "NoDerivs": "-nd",
    "No Derivative Works": "-nd",
}

# Labels for common SPDX identifiers, keyed by a prefix long enough to distinguish them.
SPDX_LABELS = {
    "MIT": "mit",
    "Apache-2.0": "apache-2",
    "BSD": "bsd",
    "ISC": "isc",
    "MPL-2.0": "mpl-2",
    "GPL": "gpl",
    "LGPL": "lgpl",
    "AGPL": "agpl",
    "Unlicense": "unlicense",
    "CC0": "cc0",
}


def _generate_license_names() -> Iterator[tuple[str, str]]:
    for kind, label in GNU_KINDS.items():
        yield label, f"under the GNU {kind} General Public License"
    for identifier, label in SPDX_LABELS.items():
        yield label, f"SPDX-License-Identifier: {identifier}"
    for commercial, adaptation, version in product(
        CC_COMMERCIAL_SUFFIXES, CC_ADAPTATION_SUFFIXES, ("2.0", "2.5", "3.0", "4.0")
    ):
        label = f"cc-by{CC_COMMERCIAL_SUFFIXES[commercial]}{CC_ADAPTATION_SUFFIXES[adaptation]}"
        yield label, f"Creative Commons Attribution {commercial} {adaptation} {version}"
        yield label, f"SPDX-License-Identifier: {label}-{version}"


NAMES = tuple(
    Template(label, text, is_name=True)
    for label, text in dict.fromkeys(_generate_license_names())
)
TEMPLATES = PHRASES + NOTICES + NAMES
