"""Default templates for licence detection."""

from __future__ import annotations

from typing import NamedTuple


class LicenceTemplate(NamedTuple):
    """Text that identifies a licence. A match must contain every key phrase verbatim."""

    label: str
    text: str
    key_phrases: tuple[str, ...]


def name(label: str, phrase: str) -> LicenceTemplate:
    """Create a template that consists of a single key phrase."""
    return LicenceTemplate(label, phrase, (phrase,))


# Names of the three most common licence families.
COMMON_NAMES = (
    name("mit", "MIT License"),
    name("apache", "Apache License"),
    name("gpl", "General Public License"),
)

# Additional licence names, abbreviations and SPDX tags.
OTHER_NAMES = (
    name("mit", "SPDX-License-Identifier: MIT"),
    name("apache", "SPDX-License-Identifier: Apache"),
    name("gpl", "SPDX-License-Identifier: GPL"),
    name("lgpl", "SPDX-License-Identifier: LGPL"),
    name("agpl", "SPDX-License-Identifier: AGPL"),
    name("bsd", "SPDX-License-Identifier: BSD"),
    name("mpl", "SPDX-License-Identifier: MPL"),
    name("lgpl", "Lesser General Public License"),
    name("agpl", "Affero General Public License"),
    name("bsd", "BSD License"),
    name("isc", "ISC License"),
    name("mpl", "Mozilla Public License"),
    name("epl", "Eclipse Public License"),
    name("cc0", "CC0 1.0"),
    name("cc-by", "CC BY 4.0"),
    name("cc-by", "Creative Commons Attribution 4.0"),
    name("cc-by-sa", "CC BY-SA"),
    name("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    name("cc-by-nc", "CC BY-NC"),
    name("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    name("cc-by-nd", "CC BY-ND"),
    name("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    name("all-rights-reserved", "All rights reserved"),
)

# Opening sentences of standard licence notices, which files often quote without naming the licence.
NOTICES = (
    LicenceTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
        ("free of charge", "without restriction"),
    ),
    LicenceTemplate(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
        ("Apache", "in compliance with"),
    ),
    LicenceTemplate(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
        ("GNU General Public",),
    ),
    LicenceTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met: Redistributions of source code "
        "must retain the above copyright notice, this list of conditions and the following "
        "disclaimer.",
        ("source and binary forms", "are permitted"),
    ),
    LicenceTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
        ("with or without fee", "is hereby granted"),
    ),
    LicenceTemplate(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at",
        ("Mozilla Public",),
    ),
    LicenceTemplate(
        "zlib",
        "Permission is granted to anyone to use this software for any purpose, including "
        "commercial applications, and to alter it and redistribute it freely, subject to the "
        "following restrictions",
        ("including commercial applications", "redistribute it freely"),
    ),
    LicenceTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        ("unencumbered software", "public domain"),
    ),
)

TEMPLATES = COMMON_NAMES + OTHER_NAMES + NOTICES
