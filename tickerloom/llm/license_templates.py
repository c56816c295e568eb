"""Text and notice templates for well-known public licences, keyed by SPDX identifier."""

from __future__ import annotations

# Phrases that precede the licence name in a one-line notice.
_NOTICE_PREFIXES = (
    "licensed under",
    "released under",
    "distributed under",
    "available under",
    "published under",
    "terms of",
)

_GNU_FAMILIES = {
    "GPL": ("", (2, 3)),
    "LGPL": ("Lesser", (2.1, 3)),
    "AGPL": ("Affero", (3,)),
}
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
_CREATIVE_COMMONS_KINDS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")

# Common names and aliases for the remaining licences.
_LICENSE_NAMES = {
    "MIT": ("MIT License",),
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ),
    "Apache": ("Apache License",),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License"),
    "ISC": ("ISC License",),
    "MPL-2.0": (
        "Mozilla Public License, Version 2.0",
        "Mozilla Public License, v. 2.0",
    ),
    "MPL": ("Mozilla Public License",),
    "CC0-1.0": ("CC0 1.0",),
}

_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list
    of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
    notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
_BSD_NO_ENDORSEMENT = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """
    This software is provided by the copyright holders and contributors "as is" and any express or implied warranties,
    including, but not limited to, the implied warranties of merchantability and fitness for a particular purpose are
    disclaimed. In no event shall the copyright holder or contributors be liable for any direct, indirect, incidental,
    special, exemplary, or consequential damages (including, but not limited to, procurement of substitute goods or
    services; loss of use, data, or profits; or business interruption) however caused and on any theory of liability,
    whether in contract, strict liability, or tort (including negligence or otherwise) arising in any way out of the
    use of this software, even if advised of the possibility of such damage."""

_GNU_HEADER = """
    This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published
    by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.
    This program is distributed in the hope that it will be useful, but without any warranty; without even the implied
    warranty of merchantability or fitness for a particular purpose. See the {name} for more details. You should have
    received a copy of the {name} along with this program."""

# Full licence texts, or the standard header for longer licences.
_LICENSE_TEXTS = {
    "MIT": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software. The software is provided "as is", without warranty of any kind, express
        or implied, including but not limited to the warranties of merchantability, fitness for a particular purpose
        and noninfringement. In no event shall the authors or copyright holders be liable for any claim, damages or
        other liability, whether in an action of contract, tort or otherwise, arising from, out of or in connection
        with the software or the use or other dealings in the software.""",
    "ISC": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies. The
        software is provided "as is" and the author disclaims all warranties with regard to this software including
        all implied warranties of merchantability and fitness. In no event shall the author be liable for any special,
        direct, indirect, or consequential damages or any damages whatsoever resulting from loss of use, data or
        profits, whether in an action of contract, negligence or other tortious action, arising out of or in
        connection with the use or performance of this software.""",
    "BSD-2-Clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER,
    "Apache-2.0": """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
        required by applicable law or agreed to in writing, software distributed under the License is distributed on
        an "as is" basis, without warranties or conditions of any kind, either express or implied. See the License for
        the specific language governing permissions and limitations under the License.""",
    "MPL-2.0": """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "Unlicense": """
        This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
        for any purpose, commercial or non-commercial, and by any means.""",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
}


def build_standard_templates() -> list[tuple[str, str]]:
    """Return (identifier, template) pairs, where each template is a licence text or a one-line notice.

    Unversioned notices use the licence family as their identifier, such as GPL or CC-BY-NC.
    """
    templates = list(_LICENSE_TEXTS.items())
    names = [
        (identifier, name)
        for identifier, aliases in _LICENSE_NAMES.items()
        for name in aliases
    ]
    for family, (qualifier, versions) in _GNU_FAMILIES.items():
        name = f"GNU {qualifier} General Public License"
        names += [(family, name), (family, f"GNU {family}")]
        for version in versions:
            identifier = f"{family}-{version:.1f}"
            templates.append(
                (identifier, _GNU_HEADER.format(name=name, version=version))
            )
            names += [
                (identifier, f"{name}, version {version}"),
                (identifier, f"GNU {family} v{version}"),
            ]
    for kind in _CREATIVE_COMMONS_KINDS:
        full_name = "-".join(_CREATIVE_COMMONS_TERMS[term] for term in kind.split("-"))
        for version in ("", "3.0", "4.0"):
            identifier = f"CC-{kind}-{version}".removesuffix("-")
            names += [
                (identifier, f"CC {kind} {version}"),
                (identifier, f"Creative Commons {full_name} {version}"),
            ]
    return templates + [
        (identifier, f"{prefix} {name}")
        for identifier, name in names
        for prefix in _NOTICE_PREFIXES
    ]
