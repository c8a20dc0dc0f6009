"""Default license texts and notices used for license detection."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One text variant of a license. ``required`` lists the words that distinguish it from similar licenses."""

    license: str
    text: str
    required: str = ""


_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{kind} Public License as published by the Free Software Foundation, either version {version} of the License, or (at
your option) any later version."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution."""

_BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

_APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
the specific language governing permissions and limitations under the License."""

_MOZILLA_NOTICE = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."

_UNLICENSE_NOTICE = (
    "This is free and unencumbered software released into the public domain."
)

# (SPDX family, words preceding "Public License", version)
_GNU_LICENSES = (
    ("GPL", "General", "2"),
    ("GPL", "General", "3"),
    ("LGPL", "Lesser General", "2.1"),
    ("LGPL", "Lesser General", "3"),
    ("AGPL", "Affero General", "3"),
)

# Maps each Creative Commons license abbreviation to its full name.
_CREATIVE_COMMONS_LICENSES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def standard_templates() -> list[LicenseTemplate]:
    """Return texts, notices and tags for common open licenses, named by SPDX id, plus "All rights reserved"."""
    templates = [
        LicenseTemplate("MIT", _MIT_GRANT, "sublicense"),
        LicenseTemplate("MIT", "Released under the MIT License.", "MIT"),
        LicenseTemplate("ISC", _ISC_GRANT, "fee"),
        LicenseTemplate("Apache-2.0", _APACHE_NOTICE, "Apache 2"),
        LicenseTemplate(
            "Apache-2.0", "Licensed under the Apache License, Version 2.0.", "Apache 2"
        ),
        LicenseTemplate("BSD-2-Clause", _BSD_CONDITIONS, "binary"),
        LicenseTemplate(
            "BSD-3-Clause", f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT}", "binary endorse"
        ),
        LicenseTemplate("MPL-2.0", _MOZILLA_NOTICE, "Mozilla 2"),
        LicenseTemplate("Unlicense", _UNLICENSE_NOTICE, "unencumbered"),
        LicenseTemplate(
            "CC0-1.0", "This work is marked with CC0 1.0 Universal.", "CC0"
        ),
    ]
    for family, kind, version in _GNU_LICENSES:
        spdx_id, required = f"{family}-{float(version)}", f"GNU {kind} {version}"
        short_notice = f"This work is licensed under the GNU {kind} Public License, version {version}."
        templates += [
            LicenseTemplate(spdx_id, text, required)
            for text in (short_notice, _GNU_NOTICE.format(kind=kind, version=version))
        ]
    for abbreviation, full_name in _CREATIVE_COMMONS_LICENSES.items():
        notice = f"This work is licensed under a Creative Commons {full_name} 4.0 International License."
        templates.append(
            LicenseTemplate(
                f"CC-{abbreviation}-4.0",
                f"Licensed under CC {abbreviation} 4.0.",
                f"CC {abbreviation} 4",
            )
        )
        templates.append(
            LicenseTemplate(f"CC-{abbreviation}-4.0", notice, f"{full_name} 4")
        )
    spdx_ids = dict.fromkeys(template.license for template in templates)
    templates += [
        LicenseTemplate(spdx_id, f"SPDX-License-Identifier: {spdx_id}", spdx_id)
        for spdx_id in spdx_ids
    ]
    return [*templates, LicenseTemplate("All-Rights-Reserved", "All rights reserved.")]
