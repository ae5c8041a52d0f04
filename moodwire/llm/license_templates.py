"""The names and standard notices of common public licences, in their published wording."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """Reference text that identifies the licence ``label``.

    Without ``key_phrases``, the words must match exactly. With them, minor variations in wording
    are allowed, but each key phrase must match exactly.
    """

    label: str
    name: str
    text: str
    key_phrases: tuple[str, ...] = ()


_LICENSE_NAMES = {
    "mit": ["mit license", "mit licence", "spdx license identifier mit"],
    "apache": ["apache license", "apache licence", "spdx license identifier apache"],
    "gpl": [
        "general public license",
        "gnu gpl",
        "gplv2",
        "gplv3",
        "spdx license identifier gpl",
    ],
    "lgpl": ["lesser general public license", "spdx license identifier lgpl"],
    "agpl": ["affero general public license", "spdx license identifier agpl"],
    "bsd": ["bsd license", "bsd 2 clause", "bsd 3 clause"],
    "isc": ["isc license", "spdx license identifier isc"],
    "mpl": ["mozilla public license", "spdx license identifier mpl"],
    "epl": ["eclipse public license", "spdx license identifier epl"],
    "unlicense": ["the unlicense", "spdx license identifier unlicense"],
    "cc0": ["cc0 1 0", "creative commons zero"],
    "cc-by": ["cc by 3 0", "cc by 4 0", "creative commons attribution 4 0"],
    "cc-by-sa": ["cc by sa", "creative commons attribution sharealike"],
    "cc-by-nd": ["cc by nd", "creative commons attribution noderivatives"],
    "cc-by-nc": ["cc by nc", "creative commons attribution noncommercial"],
    "all-rights-reserved": ["all rights reserved"],
}

_GNU_NOTICE = """
    This program is free software: you can redistribute it and/or modify it under the terms of the
    GNU {} Public License as published by the Free Software Foundation, either version 3 of the
    License, or (at your option) any later version.
"""

_NOTICES = [
    LicenseTemplate(
        "mit",
        "mit grant",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software""",
        ("permission is hereby granted", "free of charge", "without restriction"),
    ),
    LicenseTemplate(
        "apache",
        "apache notice",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
        file except in compliance with the License. You may obtain a copy of the License at""",
        ("apache", "except in compliance"),
    ),
    LicenseTemplate(
        "bsd",
        "bsd grant",
        """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: Redistributions of source code
        must retain the above copyright notice, this list of conditions and the following
        disclaimer.""",
        ("source and binary forms", "are permitted provided"),
    ),
    LicenseTemplate(
        "isc",
        "isc grant",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
        ("for any purpose", "with or without fee is hereby granted"),
    ),
    LicenseTemplate(
        "mpl",
        "mpl notice",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If
        a copy of the MPL was not distributed with this file, You can obtain one at""",
        ("subject to the terms", "mozilla"),
    ),
    LicenseTemplate(
        "zlib",
        "zlib grant",
        """Permission is granted to anyone to use this software for any purpose, including
        commercial applications, and to alter it and redistribute it freely, subject to the
        following restrictions""",
        ("permission is granted to anyone", "including commercial applications"),
    ),
    LicenseTemplate(
        "unlicense",
        "unlicense dedication",
        """This is free and unencumbered software released into the public domain. Anyone is free
        to copy, modify, publish, use, compile, sell, or distribute this software""",
        ("unencumbered software", "into the public domain"),
    ),
    LicenseTemplate(
        "gpl", "gpl notice", _GNU_NOTICE.format("General"), ("gnu general public",)
    ),
    LicenseTemplate(
        "lgpl", "lgpl notice", _GNU_NOTICE.format("Lesser General"), ("gnu lesser",)
    ),
    LicenseTemplate(
        "agpl", "agpl notice", _GNU_NOTICE.format("Affero General"), ("gnu affero",)
    ),
]

TEMPLATES = (
    *(
        LicenseTemplate(label, name, name)
        for label, names in _LICENSE_NAMES.items()
        for name in names
    ),
    *_NOTICES,
)
