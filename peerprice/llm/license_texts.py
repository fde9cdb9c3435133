"""Names and standard notices used to detect common licences."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A text template that identifies the licence `label`. Required key phrases are enclosed in braces."""

    name: str
    label: str
    text: str


# Maps each phrase that names a licence to its label.
LICENSE_NAMES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "bsd-style license": "bsd",
    "isc license": "isc",
    "boost software license": "boost",
    "european union public licence": "eupl",
    "mit licence": "mit",
    "apache licence": "apache",
    "general public licence": "gpl",
    "spdx license identifier mit": "mit",
    "spdx license identifier apache": "apache",
    "spdx license identifier gpl": "gpl",
    "spdx license identifier lgpl": "lgpl",
    "spdx license identifier agpl": "agpl",
    "spdx license identifier mpl": "mpl",
    "spdx license identifier epl": "epl",
    "spdx license identifier bsd": "bsd",
    "spdx license identifier isc": "isc",
    "spdx license identifier bsl-1.0": "boost",
    "spdx license identifier zlib": "zlib",
    "spdx license identifier unlicense": "unlicense",
    "cc by 3.0": "cc-by",
    "cc by 4.0": "cc-by",
    "cc by-sa": "cc-by-sa",
    "cc by-nc": "cc-by-nc",
    "cc by-nd": "cc-by-nd",
    "cc0 1.0": "cc0",
    "creative commons attribution 4.0": "cc-by",
    "creative commons attribution-sharealike": "cc-by-sa",
    "creative commons attribution-noncommercial": "cc-by-nc",
    "all rights reserved": "all-rights-reserved",
}

# The opening words of each licence's published grant or file notice, keyed by label.
LICENSE_NOTICES = {
    "mit": """{Permission is hereby granted, free of charge}, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        {without restriction}, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
        whom the Software is furnished to do so""",
    "apache": """Licensed under the Apache License, Version 2.0 (the "License"); {you may not use this
        file except in compliance} with the License. You may obtain a copy of the License at
        http://www.{apache}.org/licenses/LICENSE-2.0""",
    "gpl": """This program is free software: {you can redistribute it} and/or modify it under the terms
        of the {GNU General Public} License as published by the Free Software Foundation, either
        version 3 of the License, or (at your option) any later version.""",
    "lgpl": """This library is free software; {you can redistribute it} and/or modify it under the terms
        of the {GNU Lesser General Public} License as published by the Free Software Foundation; either
        version 2.1 of the License, or (at your option) any later version.""",
    "agpl": """This program is free software: {you can redistribute it} and/or modify it under the terms
        of the {GNU Affero General Public} License as published by the Free Software Foundation, either
        version 3 of the License, or (at your option) any later version.""",
    "boost": """Distributed under the {Boost Software License}, Version 1.0. (See accompanying file
        LICENSE_1_0.txt or copy at https://www.boost.org/LICENSE_1_0.txt)""",
    "bsd": """{Redistribution and use in source and binary forms}, with or without modification, {are
        permitted} provided that the following conditions are met: Redistributions of source code must
        retain the above copyright notice, this list of conditions and the following disclaimer.""",
    "isc": """{Permission to use, copy, modify}, and/or distribute this software for any purpose {with or
        without fee} is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    "mpl": """This {Source Code Form is subject to the terms} of the {Mozilla} Public License, v. 2.0. If
        a copy of the MPL was not distributed with this file, You can obtain one at
        https://mozilla.org/MPL/2.0/.""",
    "zlib": """{Permission is granted to anyone to use this software} for any purpose, including
        commercial applications, and to {alter it and redistribute it freely}, subject to the following
        restrictions: The origin of this software must not be misrepresented""",
    "unlicense": """This is {free and unencumbered software} released into the {public domain}. Anyone is
        free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
        code form or as a compiled binary, for any purpose, commercial or non-commercial""",
}

TEMPLATES = (
    *(
        LicenseTemplate(phrase, label, f"{{{phrase}}}")
        for phrase, label in LICENSE_NAMES.items()
    ),
    *(
        LicenseTemplate(f"{label} notice", label, text)
        for label, text in LICENSE_NOTICES.items()
    ),
)
