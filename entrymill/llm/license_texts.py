"""Reference texts of common licenses and of the notices that refer to them."""

from __future__ import annotations

from dataclasses import dataclass

# License categories, ordered from most to least restrictive.
RESTRICTED, COPYLEFT, PERMISSIVE = CATEGORIES = "restricted", "copyleft", "permissive"


@dataclass(frozen=True)
class LicenseTemplate:
    """One variant of a license text. A match requires every word in `key` to be aligned."""

    license: str
    category: str
    text: str
    key: str = ""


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
permitted provided that the following conditions are met: Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at"""
_APACHE_NOTICE = "Licensed under the Apache License, Version 2.0"

_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
copy of the MPL was not distributed with this file, You can obtain one at"""

_UNLICENSE = "This is free and unencumbered software released into the public domain."

_GNU_HEADER = """is free software: you can redistribute it and/or modify it under the terms of the
GNU {kind} General Public License as published by the Free Software Foundation, either version
{version} of the License, or (at your option) any later version."""
_GNU_NOTICE = "licensed under the GNU {kind} General Public License, version {version}"
_GNU_LICENSES = (
    ("GPL-2.0", "", "2"),
    ("GPL-3.0", "", "3"),
    ("LGPL-2.1", "Lesser", "2.1"),
    ("LGPL-3.0", "Lesser", "3"),
    ("AGPL-3.0", "Affero", "3"),
)

_CREATIVE_COMMONS = (
    ("BY", "Attribution", PERMISSIVE),
    ("BY-SA", "Attribution-ShareAlike", COPYLEFT),
    ("BY-ND", "Attribution-NoDerivatives", RESTRICTED),
    ("BY-NC", "Attribution-NonCommercial", RESTRICTED),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", RESTRICTED),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", RESTRICTED),
)

TEMPLATES = (
    LicenseTemplate("MIT", PERMISSIVE, _MIT),
    LicenseTemplate("MIT", PERMISSIVE, "Released under the MIT License", "MIT License"),
    LicenseTemplate("ISC", PERMISSIVE, _ISC),
    LicenseTemplate("BSD-2-Clause", PERMISSIVE, f"All rights reserved. {_BSD}"),
    LicenseTemplate(
        "BSD-3-Clause", PERMISSIVE, f"All rights reserved. {_BSD} {_BSD_THIRD_CLAUSE}"
    ),
    LicenseTemplate("Apache-2.0", PERMISSIVE, _APACHE, "Apache"),
    LicenseTemplate("Apache-2.0", PERMISSIVE, _APACHE_NOTICE, "Apache 2"),
    LicenseTemplate("Unlicense", PERMISSIVE, _UNLICENSE, "unencumbered"),
    LicenseTemplate("MPL-2.0", COPYLEFT, _MPL, "Mozilla"),
    *(
        LicenseTemplate(
            name,
            COPYLEFT,
            text.format(kind=kind, version=version),
            f"GNU {kind} {version}",
        )
        for name, kind, version in _GNU_LICENSES
        for text in (_GNU_HEADER, _GNU_NOTICE)
    ),
    *(
        LicenseTemplate(f"CC-{code}-4.0", category, text, key)
        for code, title, category in _CREATIVE_COMMONS
        for text, key in (
            (f"Licensed under CC {code} 4.0", f"CC {code} 4"),
            (
                f"licensed under a Creative Commons {title} 4.0 International License",
                f"{title} 4",
            ),
        )
    ),
    LicenseTemplate("All-Rights-Reserved", RESTRICTED, "All rights reserved"),
)
