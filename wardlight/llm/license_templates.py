"""Default phrases and templates for license detection."""

# Exact-match phrases: the label is assigned wherever the words appear consecutively.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Names and single-sentence excerpts of well-known public licenses and notices, keyed by label.
TEMPLATES = {
    "mit": (
        "under the MIT License",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    "apache-2": (
        "Apache License, Version 2.0",
        "SPDX-License-Identifier: Apache-2.0",
        "www.apache.org/licenses/LICENSE-2.0",
    ),
    "bsd": (
        "SPDX-License-Identifier: BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    "isc": (
        "SPDX-License-Identifier: ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    "gpl-2": (
        "GNU General Public License, version 2",
        "SPDX-License-Identifier: GPL-2.0",
    ),
    "gpl-3": (
        "GNU General Public License, version 3",
        "SPDX-License-Identifier: GPL-3.0",
    ),
    "gpl": ("terms of the GNU General Public License",),
    "lgpl": (
        "GNU Lesser General Public License",
        "SPDX-License-Identifier: LGPL",
    ),
    "agpl": (
        "GNU Affero General Public License",
        "SPDX-License-Identifier: AGPL",
    ),
    "mpl-2": (
        "Mozilla Public License Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    "unlicense": (
        "This is free and unencumbered software released into the public domain",
    ),
    "cc0": (
        "CC0 1.0 Universal",
        "creativecommons.org/publicdomain/zero",
    ),
    "cc-by": (
        "under CC BY 4.0",
        "Creative Commons Attribution 4.0 International",
    ),
    "cc-by-sa": (
        "CC BY-SA",
        "Creative Commons Attribution-ShareAlike",
    ),
    "cc-by-nd": (
        "CC BY-ND",
        "Creative Commons Attribution-NoDerivatives",
    ),
    "cc-by-nc": (
        "CC BY-NC",
        "Creative Commons Attribution-NonCommercial",
    ),
    "all-rights-reserved": ("All rights reserved",),
}
