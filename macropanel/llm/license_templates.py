"""Text templates for detecting license notices in documents."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license notice template. Key phrases, in ``{braces}``, must match word for word; the rest may vary."""

    name: str
    label: str
    text: str


# Minimal notices for the three most common licenses.
BASE_TEMPLATES = (
    Template("mit-statement", "mit", "{under the MIT license}"),
    Template("apache-2-statement", "apache-2", "{Apache License, Version 2}"),
    Template("cc-by-nc-statement", "cc-by-nc", "{CC BY-NC}"),
)

# Names of public licenses, and the opening words of their standard notices.
_NOTICES = (
    Template(
        "mit-grant",
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software {without restriction}",
    ),
    Template("apache-2-address", "apache-2", "{apache.org/licenses/LICENSE-2.0}"),
    Template("apache-2-name", "apache-2", "{Apache License 2.0}"),
    Template(
        "bsd-grant",
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, {are permitted} "
        "provided that the following conditions are met",
    ),
    Template(
        "isc-grant",
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose {with or without fee} "
        "is hereby granted",
    ),
    Template(
        "gpl-2-name", "gpl-2", "under the {GNU General Public License, version 2}"
    ),
    Template(
        "gpl-3-name", "gpl-3", "under the {GNU General Public License, version 3}"
    ),
    Template(
        "gpl-2-notice",
        "gpl-2",
        "under the terms of the {GNU General Public License} as published by the Free Software Foundation; "
        "either {version 2} of the License",
    ),
    Template(
        "gpl-3-notice",
        "gpl-3",
        "under the terms of the {GNU General Public License} as published by the Free Software Foundation, "
        "either {version 3} of the License",
    ),
    Template("lgpl-name", "lgpl", "the GNU {Lesser General Public License}"),
    Template("agpl-name", "agpl", "the GNU {Affero General Public License}"),
    Template("mpl-2-notice", "mpl-2", "the {Mozilla Public License}, v. {2.0}"),
    Template("cc-by-short", "cc-by", "{CC BY 4.0}"),
    Template("cc-by-name", "cc-by", "{Creative Commons Attribution 4.0} International"),
    Template("cc-by-sa-short", "cc-by-sa", "{CC BY-SA}"),
    Template("cc-by-sa-name", "cc-by-sa", "{Creative Commons Attribution-ShareAlike}"),
    Template(
        "cc-by-nc-name", "cc-by-nc", "{Creative Commons Attribution-NonCommercial}"
    ),
    Template("cc-by-nd-short", "cc-by-nd", "{CC BY-ND}"),
    Template("cc0-name", "cc0", "{CC0 1.0} Universal"),
    Template(
        "unlicense-notice",
        "unlicense",
        "{free and unencumbered software} released into the public domain",
    ),
    Template("rights-reserved", "all-rights-reserved", "{All rights reserved}"),
)

# Maps SPDX identifiers to license labels.
_SPDX_LABELS = {
    "MIT": "mit",
    "Apache-2.0": "apache-2",
    "BSD": "bsd",
    "ISC": "isc",
    "GPL-2.0": "gpl-2",
    "GPL-3.0": "gpl-3",
    "LGPL": "lgpl",
    "AGPL": "agpl",
    "MPL-2.0": "mpl-2",
    "Unlicense": "unlicense",
}

TEMPLATES = (
    *BASE_TEMPLATES,
    *_NOTICES,
    *(
        Template(f"{label}-tag", label, f"{{SPDX-License-Identifier: {tag}}}")
        for tag, label in _SPDX_LABELS.items()
    ),
)
