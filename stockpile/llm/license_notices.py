"""Common license notices: name, family and wording.

Within a family, whose wordings overlap, only the best match of a text counts.
"""

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_VERSIONS = {"4.0": "International", "3.0": "Unported", "2.5": "Generic", "2.0": "Generic"}

# SPDX identifiers whose licenses have another name here.
SPDX_NAMES = {"BSD-2-Clause": "BSD", "BSD-3-Clause": "BSD"}

# Titles of the GNU licenses' full texts, with the version and date below them.
_GNU_TITLES = [
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
]

NOTICES = [
    ("MIT", "mit", "Released under the MIT License."),
    ("MIT", "mit", "Licensed under the MIT License."),
    ("MIT", "mit", "This project is licensed under the MIT License"),
    (
        "MIT",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    ("Apache-2.0", "apache", "Licensed under the Apache License, Version 2.0."),
    (
        "BSD",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    (
        "ISC",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    ),
    ("GPL-3.0", "gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "gpl", "This work is licensed under the GNU General Public License, version 2."),
    (
        "GPL",
        "gpl",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the "
        "Free Software Foundation",
    ),
    (
        "LGPL",
        "gpl",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by "
        "the Free Software Foundation",
    ),
    (
        "LGPL",
        "gpl",
        "you can redistribute it and/or modify it under the terms of the GNU Library General Public License as published by "
        "the Free Software Foundation",
    ),
    (
        "AGPL-3.0",
        "gpl",
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by "
        "the Free Software Foundation",
    ),
    *(
        (
            f"EPL-{version}",
            "epl",
            "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
            f"{sign}{version} which",
        )
        for version, sign in (("1.0", "v"), ("2.0", "v"), ("2.0", "v. "), ("2.0", ""))
    ),
    (
        "MPL-2.0",
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    *(
        (f"CC-{code}-{version}", "cc", wording)
        for code, name in _CREATIVE_COMMONS.items()
        for version, kind in _VERSIONS.items()
        for wording in (
            f"Licensed under CC {code} {version}.",
            f"licensed under a Creative Commons {name} {version} {kind} License",
            f"licensed under the Creative Commons {name} {version} {kind} License",
        )
    ),
    ("CC0-1.0", "cc", "This work is dedicated to the public domain under CC0 1.0."),
    ("CC0-1.0", "cc", "has waived all copyright and related or neighboring rights to"),
    ("Unlicense", "unlicense", "This is free and unencumbered software released into the public domain."),
    ("all-rights-reserved", "reserved", "All rights reserved."),
    *((name, "gpl", title) for name, title in _GNU_TITLES),
    ("Apache-2.0", "apache", "Apache License Version 2.0, January 2004"),
    ("BSL-1.0", "boost", "Distributed under the Boost Software License, Version 1.0."),
    (
        "BSL-1.0",
        "boost",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
        "accompanying documentation covered by this license",
    ),
]
