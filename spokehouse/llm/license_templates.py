"""Text templates for common licenses, keyed by SPDX identifier.

Templates cover standard notices, the full terms of short licenses, and the titles of long ones.
"""

_GNU_GRANT = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the {name} as published by the Free Software Foundation, either version {version} of the "
    "License, or (at your option) any later version."
)
_BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: Redistributions of source code "
    "must retain the above copyright notice, this list of conditions and the following "
    "disclaimer. Redistributions in binary form must reproduce the above copyright notice, this "
    "list of conditions and the following disclaimer in the documentation and/or other materials "
    "provided with the distribution."
)
_BSD_THIRD_CLAUSE = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to "
    "endorse or promote products derived from this software without specific prior written "
    "permission."
)
_BSD_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS '
    "OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF "
    "MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE "
    "COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, "
    "EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE "
    "GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED "
    "AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING "
    "NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED "
    "OF THE POSSIBILITY OF SUCH DAMAGE."
)


def _build_bsd_templates(n_clauses: int, terms: str) -> tuple[str, ...]:
    notice = f"Licensed under the BSD {n_clauses}-Clause License."
    return notice, f"{terms} {_BSD_DISCLAIMER}", terms


def _build_gnu_templates(
    short_name: str, name: str, version: str, release_date: str
) -> tuple[str, ...]:
    return (
        f"{name}, Version {version}, {release_date}",
        f"Licensed under the {name}, version {version}.",
        f"Licensed under the {short_name} v{version} ({short_name}v{version}).",
        _GNU_GRANT.format(name=name, version=version),
    )


def _build_cc_templates(short_name: str, name: str) -> tuple[str, ...]:
    return (
        f"Licensed under CC {short_name} 4.0.",
        f"This work is licensed under a Creative Commons {name} 4.0 International License.",
    )


TEMPLATES = {
    "AGPL-3.0": _build_gnu_templates(
        "AGPL", "GNU Affero General Public License", "3", "19 November 2007"
    ),
    "Apache-2.0": (
        "Apache License, Version 2.0, January 2004, http://www.apache.org/licenses/",
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License. You may obtain a copy of the License. Unless "
        "required by applicable law or agreed to in writing, software distributed under the "
        'License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY '
        "KIND, either express or implied. See the License for the specific language governing "
        "permissions and limitations under the License.",
    ),
    "BSD-2-Clause": _build_bsd_templates(2, _BSD_TERMS),
    "BSD-3-Clause": _build_bsd_templates(3, f"{_BSD_TERMS} {_BSD_THIRD_CLAUSE}"),
    "CC-BY-4.0": _build_cc_templates("BY", "Attribution"),
    "CC-BY-NC-4.0": _build_cc_templates("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-SA-4.0": _build_cc_templates("BY-SA", "Attribution-ShareAlike"),
    "CC0-1.0": (
        "CC0 1.0 Universal",
        "Dedicated to the public domain under CC0 1.0 Universal.",
    ),
    "GPL-1.0": _build_gnu_templates(
        "GPL", "GNU General Public License", "1", "February 1989"
    ),
    "GPL-2.0": _build_gnu_templates(
        "GPL", "GNU General Public License", "2", "June 1991"
    ),
    "GPL-3.0": _build_gnu_templates(
        "GPL", "GNU General Public License", "3", "29 June 2007"
    ),
    "ISC": (
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    "LGPL-2.0": _build_gnu_templates(
        "LGPL", "GNU Library General Public License", "2", "June 1991"
    ),
    "LGPL-2.1": _build_gnu_templates(
        "LGPL", "GNU Lesser General Public License", "2.1", "February 1999"
    ),
    "LGPL-3.0": _build_gnu_templates(
        "LGPL", "GNU Lesser General Public License", "3", "29 June 2007"
    ),
    "LicenseRef-Proprietary": (
        "All rights reserved.",
        "Proprietary and confidential. Unauthorized copying of this file is strictly prohibited.",
    ),
    "MIT": (
        "Licensed under the MIT License.",
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in "
        "all copies or substantial portions of the Software.",
    ),
    "MPL-1.1": (
        "Mozilla Public License, Version 1.1",
        "The contents of this file are subject to the Mozilla Public License Version 1.1 (the "
        '"License"); you may not use this file except in compliance with the License.',
    ),
    "MPL-2.0": (
        "Mozilla Public License, Version 2.0",
        "Licensed under the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
}
