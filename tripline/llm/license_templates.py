"""Text templates for detecting well-known licenses, keyed by SPDX identifier."""

from __future__ import annotations

from collections.abc import Iterator

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
UNRECOGNIZED = "NOASSERTION"

# Short notices that refer to a license by name.
NOTICE_TEMPLATES = (
    "{}",
    "Licensed under {}",
    "Licensed under the {}",
    "Released under the {}",
    "Distributed under the terms of the {}",
    "This work is licensed under the {}",
)

LICENSE_NAMES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache 2.0 License"),
    "MIT": ("MIT License",),
    "ISC": ("ISC License",),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    "BSL-1.0": ("Boost Software License, Version 1.0",),
    "EPL-2.0": ("Eclipse Public License 2.0",),
    "MPL-2.0": ("Mozilla Public License, Version 2.0",),
    "CC0-1.0": ("CC0 1.0 Universal",),
}

# Name and version of each GNU license.
GNU = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
    terms of the {} as published by the Free Software Foundation, either version {} of the License,
    or (at your option) any later version."""

# Creative Commons license elements and their valid combinations.
CC_ELEMENTS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
CC_LICENSE_CODES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
CC_VERSIONS = ("3.0", "4.0")

_BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are
    permitted provided that the following conditions are met: Redistributions of source code must
    retain the above copyright notice, this list of conditions and the following disclaimer.
    Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
_BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may
    be used to endorse or promote products derived from this software without specific prior written
    permission."""
_BSD_DISCLAIMER = """This software is provided by the copyright holders and contributors "as is" and
    any express or implied warranties, including, but not limited to, the implied warranties of
    merchantability and fitness for a particular purpose are disclaimed. In no event shall the
    copyright holder or contributors be liable for any direct, indirect, incidental, special,
    exemplary, or consequential damages (including, but not limited to, procurement of substitute
    goods or services; loss of use, data, or profits; or business interruption) however caused and
    on any theory of liability, whether in contract, strict liability, or tort (including negligence
    or otherwise) arising in any way out of the use of this software, even if advised of the
    possibility of such damage."""

# Standard license headers, titles and grant clauses.
LICENSE_TEXTS = (
    (ALL_RIGHTS_RESERVED, "All rights reserved."),
    (
        "Apache-2.0",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ),
    (
        "Apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
    ),
    (
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions:""",
    ),
    (
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    ("BSD-2-Clause", f"{_BSD_TERMS} {_BSD_DISCLAIMER}"),
    ("BSD-3-Clause", f"{_BSD_TERMS} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}"),
    (
        "MPL-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at""",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)


def _iter_license_names() -> Iterator[tuple[str, str]]:
    for license_id, names in LICENSE_NAMES.items():
        yield from ((license_id, name) for name in names)
    for license_id, (name, version) in GNU.items():
        yield license_id, f"{name}, version {version}"
    for code in CC_LICENSE_CODES:
        full_name = "-".join(CC_ELEMENTS[element] for element in code.split("-"))
        for version in CC_VERSIONS:
            yield f"CC-{code}-{version}", f"CC {code} {version}"
            yield f"CC-{code}-{version}", f"Creative Commons {full_name} {version} License"


def standard_templates() -> list[tuple[str, str]]:
    """Return a (license id, template text) pair for each known wording of each license."""
    templates = [
        *LICENSE_TEXTS,
        *((license_id, GNU_HEADER.format(*parts)) for license_id, parts in GNU.items()),
        *(
            (license_id, notice.format(name))
            for license_id, name in _iter_license_names()
            for notice in NOTICE_TEMPLATES
        ),
    ]
    spdx_ids = dict.fromkeys(
        license_id for license_id, _ in templates if license_id != ALL_RIGHTS_RESERVED
    )
    return [
        *templates,
        *((spdx_id, f"SPDX-License-Identifier: {spdx_id}") for spdx_id in spdx_ids),
    ]
