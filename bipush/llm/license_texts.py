"""Notice templates used to detect common licenses."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A notice or distinctive paragraph of a license. A license can have multiple templates."""

    license: str
    terms: str
    text: str


# Ordered from least to most restrictive.
LICENSE_CATEGORIES = (
    "public-domain",
    "permissive",
    "copyleft",
    "restricted",
    "proprietary",
)

# Standard notices and paragraphs, keyed by (SPDX identifier, category).
_NOTICES = {
    ("Apache-2.0", "permissive"): (
        "Apache License, Version 2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License. You may obtain a copy of the License at",
    ),
    ("BSD-2-Clause", "permissive"): (
        "BSD 2-Clause License",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    ("BSD-3-Clause", "permissive"): (
        "BSD 3-Clause License",
        "nor the names of its contributors may be used to endorse or promote products derived "
        "from this software without specific prior written permission",
    ),
    ("CC0-1.0", "public-domain"): ("CC0 1.0 Universal",),
    ("ISC", "permissive"): (
        "under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    ("MIT", "permissive"): (
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    ("MPL-2.0", "copyleft"): (
        "Mozilla Public License, v. 2.0",
        "Mozilla Public License Version 2.0",
    ),
    ("Unlicense", "public-domain"): (
        "This is free and unencumbered software released into the public domain.",
    ),
}

# Name prefix and version of each GNU license, followed by the standard notice formats.
_GNU_LICENSES = {
    "AGPL-3.0": ("GNU Affero", "3"),
    "GPL-2.0": ("GNU", "2"),
    "GPL-3.0": ("GNU", "3"),
    "LGPL-2.1": ("GNU Lesser", "2.1"),
    "LGPL-3.0": ("GNU Lesser", "3"),
}
_GNU_NOTICES = (
    "{} General Public License, version {}",
    "{} General Public License v{}",
    "{} General Public License as published by the Free Software Foundation, either version {}",
)

# Category and name of each Creative Commons license, keyed by code.
_CREATIVE_COMMONS = {
    "BY": ("permissive", "Attribution"),
    "BY-NC": ("restricted", "Attribution-NonCommercial"),
    "BY-NC-ND": ("restricted", "Attribution-NonCommercial-NoDerivatives"),
    "BY-NC-SA": ("restricted", "Attribution-NonCommercial-ShareAlike"),
    "BY-ND": ("restricted", "Attribution-NoDerivatives"),
    "BY-SA": ("copyleft", "Attribution-ShareAlike"),
}


def build_common_license_templates() -> list[Template]:
    """Build templates for common software and content licenses, plus "All rights reserved"."""
    notices = dict(_NOTICES)
    for spdx_id, variant in _GNU_LICENSES.items():
        notices[spdx_id, "copyleft"] = [
            notice.format(*variant) for notice in _GNU_NOTICES
        ]
    spdx_tags = [Template(*key, f"License-Identifier: {key[0]}") for key in notices]
    for code, (category, name) in _CREATIVE_COMMONS.items():
        notices[f"CC-{code}-4.0", category] = (f"CC {code} 4.0", f"Commons {name} 4.0")
    templates = [
        Template(*key, text) for key, texts in notices.items() for text in texts
    ]
    all_rights_reserved = Template(
        "All-Rights-Reserved", "proprietary", "All rights reserved"
    )
    return [*templates, *spdx_tags, all_rights_reserved]
