"""Templates for licence detection: each licence's name as it appears in notices, and its distinctive clauses."""

_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {name} as "
    "published by the Free Software Foundation, either version {version} of the License, or (at your option) any later "
    "version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even "
    "the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details."
)
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials "
    "provided with the distribution."
)


def _gnu_templates(name: str, version: str) -> list[str]:
    return [
        f"Licensed under the {name}, version {version}",
        _GNU_NOTICE.format(name=name, version=version),
    ]


def _gfdl_templates(version: str) -> list[str]:
    return [
        f"Licensed under the GNU Free Documentation License, Version {version}",
        "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
        f"Documentation License, Version {version} or any later version published by the Free Software Foundation; "
        "with no Invariant Sections, no Front-Cover Texts, and no Back-Cover Texts. A copy of the license is included.",
    ]


def _eclipse_templates(version: str) -> list[str]:
    return [
        f"Licensed under the Eclipse Public License, version {version}",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
        f"v{version} which accompanies this distribution",
    ]


def _creative_commons_templates(code: str, name: str) -> list[str]:
    return [
        f"Licensed under CC {code} 4.0",
        f"Licensed under a Creative Commons {name} 4.0 International License",
    ]


# "All rights reserved" grants no permissions, so any licence found alongside it takes precedence.
PROPRIETARY_LICENCE = "LicenseRef-Proprietary"

# Keyed by SPDX identifier.
TEMPLATES = {
    "AGPL-3.0": _gnu_templates("GNU Affero General Public License", "3"),
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "Grant of Copyright License. Subject to the terms and conditions of this License, each Contributor hereby "
        "grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright license "
        "to reproduce, prepare Derivative Works of, publicly display, publicly perform, sublicense, and distribute the "
        "Work and such Derivative Works in Source or Object form.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at. Unless required by applicable law or "
        'agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT '
        "WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language "
        "governing permissions and limitations under the License.",
    ],
    "Artistic-1.0": [
        "Licensed under the Artistic License 1.0",
        "The intent of this document is to state the conditions under which a Package may be copied, such that the "
        "Copyright Holder maintains some semblance of artistic control over the development of the package, while "
        "giving the users of the package the right to use and distribute the Package in a more-or-less customary "
        "fashion",
    ],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License", _BSD_CONDITIONS],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License",
        f"{_BSD_CONDITIONS} Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written permission.",
    ],
    "BSL-1.0": [
        "Distributed under the Boost Software License, Version 1.0",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software "
        'and accompanying documentation covered by this license (the "Software") to use, reproduce, display, '
        "distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to "
        "permit third-parties to whom the Software is furnished to do so, all subject to the following:",
    ],
    "CC-BY-4.0": _creative_commons_templates("BY", "Attribution"),
    "CC-BY-NC-4.0": _creative_commons_templates("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-ND-4.0": _creative_commons_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "CC-BY-NC-SA-4.0": _creative_commons_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-ND-4.0": _creative_commons_templates("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-SA-4.0": _creative_commons_templates("BY-SA", "Attribution-ShareAlike"),
    "CC0-1.0": [
        "Dedicated to the public domain under CC0 1.0 Universal",
        "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring "
        "rights to this software to the public domain worldwide.",
        "To the greatest extent permitted by, but not in contravention of, applicable law, Affirmer hereby overtly, "
        "fully, permanently, irrevocably and unconditionally waives, abandons, and surrenders all of Affirmer's "
        "Copyright and Related Rights and associated claims and causes of action",
    ],
    "EPL-1.0": _eclipse_templates("1.0"),
    "EPL-2.0": _eclipse_templates("2.0"),
    "GFDL-1.2": _gfdl_templates("1.2"),
    "GFDL-1.3": _gfdl_templates("1.3"),
    "GPL-1.0": _gnu_templates("GNU General Public License", "1"),
    "GPL-2.0": _gnu_templates("GNU General Public License", "2"),
    "GPL-3.0": _gnu_templates("GNU General Public License", "3"),
    "ISC": [
        "Licensed under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "LGPL-2.0": _gnu_templates("GNU Library General Public License", "2"),
    "LGPL-2.1": _gnu_templates("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": _gnu_templates("GNU Lesser General Public License", "3"),
    PROPRIETARY_LICENCE: ["All rights reserved"],
    "MIT": [
        "Licensed under the MIT License",
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ],
    "MPL-1.1": [
        "Licensed under the Mozilla Public License, version 1.1",
        'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not '
        "use this file except in compliance with the License. You may obtain a copy of the License at. Software "
        'distributed under the License is distributed on an "AS IS" basis, WITHOUT WARRANTY OF ANY KIND, either '
        "express or implied. See the License for the specific language governing rights and limitations under the "
        "License.",
    ],
    "MPL-2.0": [
        "Licensed under the Mozilla Public License, version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at",
    ],
    "PSF-2.0": [
        "Licensed under the Python Software Foundation License Version 2",
        "Subject to the terms and conditions of this License Agreement, PSF hereby grants Licensee a nonexclusive, "
        "royalty-free, world-wide license to reproduce, analyze, test, perform and/or display publicly, prepare "
        "derivative works, distribute, and otherwise use Python alone or in any derivative version, provided, however, "
        "that PSF's License Agreement and PSF's notice of copyright are retained in Python alone or in any derivative "
        "version prepared by Licensee.",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, "
        "for any purpose, commercial or non-commercial, and by any means.",
    ],
    "Zlib": [
        "Licensed under the zlib License",
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be "
        "held liable for any damages arising from the use of this software. Permission is granted to anyone to use "
        "this software for any purpose, including commercial applications, and to alter it and redistribute it "
        "freely, subject to the following restrictions:",
    ],
}
