"""Licence name and notice templates used by the licence scanner."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """Reference text that identifies a licence.

    A notice template allows fuzzy matches, but all of its `key_phrases` must be present. A template without key
    phrases is a licence name and must match as an exact word sequence.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


def _build_exact_template(identifier: str, text: str) -> Template:
    return Template(identifier.lower(), text, (text,))


NAME_TEMPLATES = (
    Template("gpl", "GNU General Public License"),
    Template("apache", "Apache License"),
    Template("cc-by", "CC BY"),
    Template("mit", "MIT License"),
)

# SPDX identifiers. GNU identifiers also match without the SPDX tag when suffixed with "-only" or "-or-later".
_GNU_IDENTIFIERS = ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0")
_OTHER_IDENTIFIERS = (
    "MIT",
    "Apache-2.0",
    "BSD-2-Clause",
    "BSD-3-Clause",
    "ISC",
    "MPL-2.0",
    "Unlicense",
)

# Common one-line licence statements and the opening words of the official licence notices.
NOTICE_TEMPLATES = (
    Template(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License", "2.0"),
    ),
    *(
        Template(
            f"{label}-{version}",
            f"licensed under the {name}, version {version.removesuffix('.0')}",
            (name, f"version {version.removesuffix('.0')}"),
        )
        for label, name, version in (
            ("gpl", "GNU General Public License", "2.0"),
            ("gpl", "GNU General Public License", "3.0"),
            ("lgpl", "GNU Lesser General Public License", "2.1"),
            ("lgpl", "GNU Lesser General Public License", "3.0"),
            ("agpl", "GNU Affero General Public License", "3.0"),
        )
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction",
        ("Permission is hereby granted", "without restriction"),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        ("with or without fee", "hereby granted"),
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
    Template("cc0", "CC0 1.0 Universal", ("CC0",)),
    *(
        Template(f"cc-by-{terms.lower()}", f"under CC BY-{terms}", (f"CC BY-{terms}",))
        for terms in ("SA", "ND", "NC", "NC-SA", "NC-ND")
    ),
    Template(
        "cc-by",
        "licensed under a Creative Commons Attribution",
        ("Creative Commons Attribution",),
    ),
    Template(
        "cc-by-nc",
        "Creative Commons Attribution-NonCommercial",
        ("Attribution-NonCommercial",),
    ),
    Template("all-rights-reserved", "All rights reserved", ("All rights reserved",)),
    *(
        _build_exact_template(name, f"SPDX-License-Identifier: {name}")
        for name in _GNU_IDENTIFIERS + _OTHER_IDENTIFIERS
    ),
    *(
        _build_exact_template(name, f"{name}-{suffix}")
        for name in _GNU_IDENTIFIERS
        for suffix in ("only", "or-later")
    ),
)
