"""Notice and key-paragraph templates for detecting common licences, with their SPDX identifiers."""

from typing import NamedTuple

# Ordered from most to least permissive.
LICENSE_CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "restricted",
    "proprietary",
)


class License(NamedTuple):
    name: str
    terms: str
    templates: tuple[str, ...]


def _build_gnu_license(name: str, title: str, version: str) -> License:
    header = (
        "is free software: you can redistribute it and/or modify it under the terms of the "
        f"GNU {title} as published by the Free Software Foundation, either version {version} of the License"
    )
    notices = (
        f"GNU {title}, version {version}",
        f"GNU {title} v{version}",
        f"under the {name}v{version}",
    )
    return License(
        name=f"{name}-{float(version)}", terms="copyleft", templates=(header, *notices)
    )


def _build_creative_commons_license(
    code: str, title: str, category: str, version: str
) -> License:
    notices = (
        f"CC {code} {version}",
        f"Creative Commons {title} {version}",
        f"creativecommons.org/licenses/{code}/{version}",
    )
    return License(f"CC-{code}-{version}", category, notices)


_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
_BSD_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)
_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
    "to permit persons to whom the Software is furnished to do so, subject to the following conditions:"
)
_ISC_GRANT = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies."
)
_APACHE_HEADER = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
    "with the License. You may obtain a copy of the License at"
)
_MOZILLA_HEADER = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."

_CREATIVE_COMMONS_VARIANTS = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "restricted"),
    ("BY-NC", "Attribution-NonCommercial", "restricted"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"),
)

_SPDX_LICENSES = (
    License(
        "Unlicense",
        "public_domain",
        ("This is free and unencumbered software released into the public domain.",),
    ),
    License(
        "CC0-1.0",
        "public_domain",
        ("CC0 1.0", "creativecommons.org/publicdomain/zero/1.0"),
    ),
    License(
        "MIT",
        "permissive",
        (_MIT_GRANT, "under the MIT License", "The MIT License (MIT)"),
    ),
    License("ISC", "permissive", (_ISC_GRANT, "under the ISC License")),
    License("BSD-2-Clause", "permissive", (_BSD_CONDITIONS, "BSD 2-Clause License")),
    License(
        "BSD-3-Clause",
        "permissive",
        (f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT}", "BSD 3-Clause License"),
    ),
    License(
        "Apache-2.0",
        "permissive",
        (_APACHE_HEADER, "Apache License, Version 2.0", "Apache License 2.0"),
    ),
    License(
        "MPL-2.0", "copyleft", (_MOZILLA_HEADER, "Mozilla Public License, Version 2.0")
    ),
    _build_gnu_license("GPL", "General Public License", "2"),
    _build_gnu_license("GPL", "General Public License", "3"),
    _build_gnu_license("LGPL", "Lesser General Public License", "2.1"),
    _build_gnu_license("LGPL", "Lesser General Public License", "3"),
    _build_gnu_license("AGPL", "Affero General Public License", "3"),
    *[
        _build_creative_commons_license(*variant, version)
        for variant in _CREATIVE_COMMONS_VARIANTS
        for version in ("3.0", "4.0")
    ],
)

LICENSES = (
    *[
        lic._replace(templates=(*lic.templates, f"SPDX-License-Identifier: {lic.name}"))
        for lic in _SPDX_LICENSES
    ],
    License(
        "All-Rights-Reserved",
        "proprietary",
        ("All rights reserved.", "Alle Rechte vorbehalten."),
    ),
)
