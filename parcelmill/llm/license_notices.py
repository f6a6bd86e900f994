"""Names and notice texts of common licences, and training sentences generated from them."""

import random
from collections.abc import Iterator
from dataclasses import dataclass

UNKNOWN = "unknown"


@dataclass(frozen=True)
class LicenseFamily:
    """A licence family with its common `names` and standard notice `wordings`."""

    label: str
    names: tuple[str, ...]
    wordings: tuple[str, ...] = ()

    @property
    def templates(self) -> tuple[str, ...]:
        return self.names + self.wordings


def _build_gnu_family(
    label: str, name: str, versions: tuple[str, ...]
) -> LicenseFamily:
    short_names = [
        f"{label}{sep}{version}" for sep in ("-", " v", "v") for version in versions
    ]
    notice = (
        "This program is free software: you can redistribute it and/or modify it under the terms "
        f"of the {name} as published by the Free Software Foundation."
    )
    return LicenseFamily(
        label, (f"the {name}", f"the GNU {label}", *short_names), (notice,)
    )


def _build_creative_commons_family(*variants: tuple[str, str]) -> LicenseFamily:
    names = [(f"CC {code}", f"Creative Commons {terms}") for code, terms in variants]
    return LicenseFamily(f"CC-{variants[0][0]}", sum(names, ()))


# The licences' public names, and sentences from their published texts and recommended notices.
LICENSE_FAMILIES = (
    LicenseFamily(
        "MIT",
        ("the MIT License", "the Expat License"),
        (
            "SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files, to deal in the Software without "
            "restriction.",
        ),
    ),
    LicenseFamily(
        "Apache",
        ("the Apache License", "the Apache Software License", "Apache-2.0"),
        (
            "Licensed under the Apache License, Version 2.0; you may not use this file except in "
            "compliance with the License.",
        ),
    ),
    LicenseFamily(
        "BSD",
        ("the BSD License", "BSD-2-Clause", "BSD-3-Clause", "a BSD-style license"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met.",
        ),
    ),
    _build_gnu_family("GPL", "GNU General Public License", ("2", "3")),
    _build_gnu_family("LGPL", "GNU Lesser General Public License", ("2", "3")),
    _build_gnu_family("AGPL", "GNU Affero General Public License", ("3",)),
    LicenseFamily(
        "MPL",
        ("the Mozilla Public License", "MPL-2.0"),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ),
    ),
    _build_creative_commons_family(("BY", "Attribution")),
    _build_creative_commons_family(("BY-SA", "Attribution-ShareAlike")),
    _build_creative_commons_family(("BY-ND", "Attribution-NoDerivatives")),
    _build_creative_commons_family(
        ("BY-NC", "Attribution-NonCommercial"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    ),
    LicenseFamily(
        "public-domain",
        ("CC0", "Creative Commons Zero", "the Unlicense"),
        (
            "This is free and unencumbered software released into the public domain.",
            "This work is in the public domain.",
            "Dedicated to the public domain.",
        ),
    ),
    LicenseFamily(
        "proprietary",
        (),
        (
            "All rights reserved.",
            "Proprietary and confidential.",
            "No part of this publication may be reproduced without prior written permission.",
        ),
    ),
)

# Templates that grant a licence, and templates that only mention one.
_GRANT_TEMPLATES = (
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
    "Distributed under the terms of {}.",
    "The text is available under {}; additional terms may apply.",
    "Use of this source code is governed by {}.",
    "This project is published under {}, see the LICENSE file for details.",
    "License: {}",
    "SPDX-License-Identifier: {}",
)
_MENTION_TEMPLATES = (
    "What is the difference between {} and other licenses?",
    "Lawyers still argue about whether {} is compatible with our policy.",
    "This article explains the history of {} and why people criticise it.",
)
_VERSIONS = (
    "",
    "",
    " 2.0",
    " 3.0",
    " 4.0",
    " 4.0 International",
    ", version 2",
    ", version 3",
)
_COPYRIGHT_PREFIXES = (
    "",
    "",
    "",
    "Copyright the authors. ",
    "Copyright the authors, all rights reserved. ",
)
_OTHER_LICENSES = (
    "the Eclipse Public License",
    "the Artistic License",
    "the Boost Software License",
    "the Open Font License",
    "the GNU Free Documentation License",
    "a custom license",
)
_HARD_NEGATIVES = (
    "You need a valid driving license to rent a car.",
    "She is a licensed nurse and may work in all states.",
    "The second version of the software was released under great pressure.",
    "The museum is open to the general public, free of charge.",
    "All tables are reserved, and all rights of guests are respected.",
    "He studied at MIT and now maintains the Apache web server.",
    "The House of Commons debated support for creative work.",
    "Register a domain to make your project public.",
    "A gnu is a large antelope.",
)


def generate_training_sentences(
    families: tuple[LicenseFamily, ...], seed: int, n_variants: int
) -> Iterator[tuple[str, int, str]]:
    """Yield `(label, variant, text)` tuples. Word dropout increases with the variant number."""
    rng = random.Random(seed)

    def generate_grants(names: tuple[str, ...]) -> list[str]:
        return [
            rng.choice(_COPYRIGHT_PREFIXES)
            + template.format(name + rng.choice(_VERSIONS))
            for name in names
            for template in _GRANT_TEMPLATES
        ]

    for variant in range(n_variants):
        texts_by_label = {
            UNKNOWN: generate_grants(_OTHER_LICENSES) + 3 * list(_HARD_NEGATIVES)
        }
        for family in families:
            texts_by_label[family.label] = generate_grants(family.names) + len(
                _GRANT_TEMPLATES
            ) * list(family.wordings)
            texts_by_label[UNKNOWN] += [
                rng.choice(_MENTION_TEMPLATES).format(name) for name in family.names
            ]
        for label, sentences in texts_by_label.items():
            for sentence in sentences:
                retained_words = [
                    word for word in sentence.split() if rng.random() >= 0.01 * variant
                ]
                yield label, variant, " ".join(retained_words)
