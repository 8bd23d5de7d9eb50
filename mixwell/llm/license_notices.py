"""Default reference notices for licence detection."""

from typing import NamedTuple


class Notice(NamedTuple):
    """A licence's SPDX identifier and a notice text that indicates it."""

    license: str
    text: str


# Common one-line licence statements.
_STATEMENTS = [
    Notice("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    Notice("MIT", "Released under the MIT License."),
    Notice("MIT", "Licensed under the MIT License."),
    Notice("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    Notice("CC0-1.0", "CC0 1.0 Universal Public Domain Dedication"),
]

# The opening text of each licence, or its officially recommended header.
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: Redistributions of source code "
    "must retain the above copyright notice, this list of conditions and the following "
    "disclaimer. Redistributions in binary form must reproduce the above copyright notice, this "
    "list of conditions and the following disclaimer in the documentation and/or other materials "
    "provided with the distribution."
)
_HEADERS = [
    Notice(
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    Notice("BSD-2-Clause", _BSD_CONDITIONS),
    Notice(
        "BSD-3-Clause",
        f"{_BSD_CONDITIONS} Neither the name of the copyright holder nor the names of its "
        "contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission.",
    ),
    Notice(
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    Notice(
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    Notice(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
]

# The GNU licences: identifier, title and version.
_GNU = [
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
]
_GNU_STATEMENT = "This work is licensed under the {title}, version {version}."
_GNU_HEADER = (
    "you can redistribute it and/or modify it under the terms of the {title} as published by the "
    "Free Software Foundation, either version {version} of the License, or (at your option) any "
    "later version."
)

# The Creative Commons licences: short and long name.
_CREATIVE_COMMONS = [
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
]
_CREATIVE_COMMONS_FORMS = [
    "Licensed under CC {short} 4.0.",
    "licensed under a Creative Commons {long} 4.0 International License",
]

COMMON_NOTICES = (
    *_STATEMENTS,
    *_HEADERS,
    *(
        Notice(f"{spdx_id}-{suffix}", template.format(title=title, version=version))
        for spdx_id, title, version in _GNU
        for suffix, template in (("only", _GNU_STATEMENT), ("or-later", _GNU_HEADER))
    ),
    *(
        Notice(f"CC-{short}-4.0", template.format(short=short, long=long))
        for short, long in _CREATIVE_COMMONS
        for template in _CREATIVE_COMMONS_FORMS
    ),
)
