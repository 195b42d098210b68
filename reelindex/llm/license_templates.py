"""Text templates and categories for common licences."""

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")


class Template(NamedTuple):
    """Reference text that identifies a licence. A licence may have multiple templates."""

    license: str
    category: str
    text: str


# SPDX identifier, category and common names for each software licence.
_SOFTWARE_LICENSES = (
    ("Unlicense", "public_domain", ["Unlicense"]),
    ("MIT", "permissive", ["MIT License"]),
    ("ISC", "permissive", ["ISC License"]),
    ("BSD-2-Clause", "permissive", ["BSD 2-Clause License", "Simplified BSD License"]),
    ("BSD-3-Clause", "permissive", ["BSD 3-Clause License", "New BSD License"]),
    ("Apache-2.0", "permissive", ["Apache License, Version 2.0", "Apache 2.0 License"]),
    ("MPL-2.0", "copyleft", ["Mozilla Public License, Version 2.0"]),
    ("EPL-2.0", "copyleft", ["Eclipse Public License, Version 2.0"]),
    ("LGPL-2.1", "copyleft", ["GNU Lesser General Public License, version 2.1"]),
    (
        "LGPL-3.0",
        "copyleft",
        ["GNU Lesser General Public License, version 3", "LGPLv3"],
    ),
    ("GPL-1.0-or-later", "copyleft", ["GNU General Public License"]),
    ("GPL-2.0", "copyleft", ["GNU General Public License, version 2", "GPLv2"]),
    ("GPL-3.0", "copyleft", ["GNU General Public License, version 3", "GPLv3"]),
    (
        "AGPL-3.0",
        "copyleft",
        ["GNU Affero General Public License, version 3", "AGPLv3"],
    ),
)

# Abbreviation, category and full name for each Creative Commons licence.
_CREATIVE_COMMONS = (
    ("BY", "permissive", "Attribution"),
    ("BY-SA", "copyleft", "Attribution-ShareAlike"),
    ("BY-ND", "restricted", "Attribution-NoDerivatives"),
    ("BY-NC", "restricted", "Attribution-NonCommercial"),
    ("BY-NC-SA", "restricted", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "restricted", "Attribution-NonCommercial-NoDerivatives"),
)

# Grant clauses and standard file headers from the official licence texts.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer. 2.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at"""
_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
copy of the MPL was not distributed with this file, You can obtain one at"""
_GNU = """is free software: you can redistribute it and/or modify it under the terms of the GNU {}
Public License as published by the Free Software Foundation, either version {} of the License, or
(at your option) any later version."""
_UNLICENSE = "This is free and unencumbered software released into the public domain."

_LICENSE_TEXTS = {
    "Unlicense": _UNLICENSE,
    "MIT": _MIT,
    "ISC": _ISC,
    "BSD-2-Clause": _BSD,
    "BSD-3-Clause": f"{_BSD} {_BSD_THIRD_CLAUSE}",
    "Apache-2.0": _APACHE,
    "MPL-2.0": _MPL,
    "LGPL-2.1": _GNU.format("Lesser General", "2.1"),
    "LGPL-3.0": _GNU.format("Lesser General", "3"),
    "GPL-2.0": _GNU.format("General", "2"),
    "GPL-3.0": _GNU.format("General", "3"),
    "AGPL-3.0": _GNU.format("Affero General", "3"),
}


def common_templates() -> list[Template]:
    """Build notice, SPDX tag and grant clause templates for common software and content licences."""
    templates = [
        Template("CC0-1.0", "public_domain", "CC0 1.0"),
        Template("All-Rights-Reserved", "proprietary", "All rights reserved"),
    ]
    for spdx_id, category, names in _SOFTWARE_LICENSES:
        texts = [f"{prefix} the {name}" for name in names for prefix in ("under", "of")]
        texts += [f"SPDX-License-Identifier: {spdx_id}", _LICENSE_TEXTS.get(spdx_id)]
        templates += [Template(spdx_id, category, text) for text in texts if text]
    for short_name, category, full_name in _CREATIVE_COMMONS:
        for version in ("3.0", "4.0"):
            for text in (
                f"CC {short_name} {version}",
                f"Creative Commons {full_name} {version}",
            ):
                templates.append(Template(f"CC-{short_name}-{version}", category, text))
    return templates
