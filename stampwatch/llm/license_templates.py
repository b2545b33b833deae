"""Standard notices and texts of common licenses, keyed by SPDX identifier."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    license: str
    category: str
    text: str


# Ordered from least to most restrictive.
PUBLIC_DOMAIN, PERMISSIVE, COPYLEFT, RESTRICTED, PROPRIETARY = CATEGORIES = (
    "public-domain",
    "permissive",
    "copyleft",
    "restricted",
    "proprietary",
)

# Each license's category, followed by the names used for it in one-line notices.
LICENSE_NAMES = {
    "AGPL-3.0": (
        COPYLEFT,
        "the GNU Affero General Public License, version 3",
        "the AGPLv3",
    ),
    "Apache-2.0": (
        PERMISSIVE,
        "the Apache License, Version 2.0",
        "the Apache 2.0 License",
    ),
    "BSD-2-Clause": (PERMISSIVE, "the BSD 2-Clause License"),
    "BSD-3-Clause": (PERMISSIVE, "the BSD 3-Clause License"),
    "BSL-1.0": (PERMISSIVE, "the Boost Software License, Version 1.0"),
    "CC0-1.0": (PUBLIC_DOMAIN, "CC0 1.0 Universal"),
    "EPL-2.0": (COPYLEFT, "the Eclipse Public License 2.0"),
    "GFDL-1.3": (COPYLEFT, "the GNU Free Documentation License, Version 1.3"),
    "GPL-2.0": (COPYLEFT, "the GNU General Public License, version 2", "the GPLv2"),
    "GPL-3.0": (COPYLEFT, "the GNU General Public License, version 3", "the GPLv3"),
    "ISC": (PERMISSIVE, "the ISC License"),
    "LGPL-2.1": (COPYLEFT, "the GNU Lesser General Public License, version 2.1"),
    "LGPL-3.0": (
        COPYLEFT,
        "the GNU Lesser General Public License, version 3",
        "the LGPLv3",
    ),
    "MIT": (PERMISSIVE, "the MIT License"),
    "MPL-2.0": (COPYLEFT, "the Mozilla Public License, Version 2.0"),
}

# Creative Commons 4.0 licenses: abbreviation -> (category, full name of the terms).
CREATIVE_COMMONS = {
    "BY": (PERMISSIVE, "Attribution"),
    "BY-SA": (COPYLEFT, "Attribution-ShareAlike"),
    "BY-ND": (RESTRICTED, "Attribution-NoDerivatives"),
    "BY-NC": (RESTRICTED, "Attribution-NonCommercial"),
    "BY-NC-SA": (RESTRICTED, "Attribution-NonCommercial-ShareAlike"),
    "BY-NC-ND": (RESTRICTED, "Attribution-NonCommercial-NoDerivatives"),
}

NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
)

# Grant clauses from the license texts or their recommended file headers.
GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the"
    " GNU {} Public License as published by the Free Software Foundation, either version {} of the"
    " License, or (at your option) any later version."
)
LICENSE_GRANTS = {
    "AGPL-3.0": GNU_HEADER.format("Affero General", "3"),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License. You may obtain a copy of the License at"
    ),
    "BSD-2-Clause": (
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met:"
    ),
    "BSD-3-Clause": (
        "3. Neither the name of the copyright holder nor the names of its contributors may be used"
        " to endorse or promote products derived from this software without specific prior written"
        " permission."
    ),
    "GPL-2.0": GNU_HEADER.format("General", "2"),
    "GPL-3.0": GNU_HEADER.format("General", "3"),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies."
    ),
    "LGPL-2.1": GNU_HEADER.format("Lesser General", "2.1"),
    "LGPL-3.0": GNU_HEADER.format("Lesser General", "3"),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction, including without limitation the rights to use, copy, modify, merge,"
        " publish, distribute, sublicense, and/or sell copies of the Software, and to permit"
        " persons to whom the Software is furnished to do so, subject to the following conditions:"
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a"
        " copy of the MPL was not distributed with this file, You can obtain one at"
    ),
}


def build_standard_templates() -> list[LicenseTemplate]:
    licenses = LICENSE_NAMES | {
        f"CC-{abbreviation}-4.0": (
            category,
            f"CC {abbreviation} 4.0",
            f"a Creative Commons {terms} 4.0 International License",
        )
        for abbreviation, (category, terms) in CREATIVE_COMMONS.items()
    }
    notices = [
        LicenseTemplate(spdx_id, category, f"{prefix} {name}.")
        for spdx_id, (category, *aliases) in licenses.items()
        for name in aliases
        for prefix in NOTICE_PREFIXES
    ]
    grants = [
        LicenseTemplate(spdx_id, licenses[spdx_id][0], text)
        for spdx_id, text in LICENSE_GRANTS.items()
    ]
    unlicense_text = (
        "This is free and unencumbered software released into the public domain."
    )
    return [
        *notices,
        *grants,
        LicenseTemplate("Unlicense", PUBLIC_DOMAIN, unlicense_text),
        LicenseTemplate(
            "LicenseRef-All-Rights-Reserved", PROPRIETARY, "All rights reserved."
        ),
    ]
