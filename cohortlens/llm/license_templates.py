"""Built-in license templates: full texts, standard notices and one-line statements that name a license."""

from __future__ import annotations

from pathlib import Path
from typing import NamedTuple

# Phrases that precede the license name in a statement.
NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "Distributed under the terms of",
    "This work is licensed under",
    "This project is licensed under",
)
# License names as they appear in prose, keyed by SPDX identifier.
LICENSE_NAMES = {
    "AGPL-3.0": ("the GNU Affero General Public License, version 3",),
    "Apache-2.0": (
        "the Apache License, Version 2.0",
        "the Apache 2.0 License",
        "the Apache License 2.0",
    ),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "CC0-1.0": ("CC0 1.0",),
    "GPL-2.0": ("the GNU General Public License, version 2",),
    "GPL-3.0": ("the GNU General Public License, version 3",),
    "ISC": ("the ISC License",),
    "LGPL-2.1": ("the GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3",),
    "MIT": ("the MIT License",),
    "MPL-2.0": ("the Mozilla Public License, version 2.0",),
}
# Full names of the Creative Commons license terms, keyed by abbreviation.
CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


class LicenseTemplate(NamedTuple):
    """One text variant of a license. A license can have multiple templates."""

    license_id: str
    text: str


def read_templates(directory: str | Path) -> list[LicenseTemplate]:
    """Read templates from the ``<license id>.txt`` files in a local directory, e.g. the SPDX license list texts."""
    return [
        LicenseTemplate(path.stem, path.read_text("utf-8"))
        for path in sorted(Path(directory).glob("*.txt"))
    ]


def load_builtin_templates() -> list[LicenseTemplate]:
    names = LICENSE_NAMES | {
        f"CC-{abbrev}-4.0": (
            f"CC {abbrev} 4.0",
            f"a Creative Commons {full_name} 4.0 International License",
        )
        for abbrev, full_name in CREATIVE_COMMONS_TERMS.items()
    }
    return [
        *read_templates(Path(__file__).parent / "license_texts"),
        *(
            LicenseTemplate(key, f"{prefix} {name}")
            for key in names
            for name in names[key]
            for prefix in NOTICE_PREFIXES
        ),
        *(LicenseTemplate(key, f"SPDX-License-Identifier: {key}") for key in names),
        LicenseTemplate(ALL_RIGHTS_RESERVED, "All rights reserved"),
    ]
