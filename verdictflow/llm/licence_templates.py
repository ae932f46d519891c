"""Default templates for licence detection: licence names and standard notices."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """Licence text to search for. Key phrases in ``{{...}}`` must match word for word.

    ``strength`` is the score of a complete match: a name is weaker evidence than a full notice.
    """

    label: str
    text: str
    strength: float = 1.0


def _make_name_templates(label: str, *names: str) -> list[Template]:
    return [Template(label, f"{{{{{name}}}}}", strength=0.6) for name in names]


# The names of the three most common licences.
COMMON_NAMES = (
    *_make_name_templates("mit", "MIT License"),
    *_make_name_templates("apache", "Apache License"),
    *_make_name_templates("gpl", "General Public License"),
)

# Other names and SPDX identifiers.
OTHER_NAMES = (
    *_make_name_templates(
        "agpl", "Affero General Public License", "SPDX-License-Identifier: AGPL"
    ),
    *_make_name_templates("apache", "SPDX-License-Identifier: Apache"),
    *_make_name_templates("bsd", "BSD License", "BSD 2-Clause", "BSD 3-Clause"),
    *_make_name_templates(
        "cc-by", "CC BY 3.0", "CC BY 4.0", "Creative Commons Attribution 4.0"
    ),
    *_make_name_templates(
        "cc-by-nc", "CC BY-NC", "Creative Commons Attribution-NonCommercial"
    ),
    *_make_name_templates(
        "cc-by-nd", "CC BY-ND", "Creative Commons Attribution-NoDerivatives"
    ),
    *_make_name_templates(
        "cc-by-sa", "CC BY-SA", "Creative Commons Attribution-ShareAlike"
    ),
    *_make_name_templates("cc0", "CC0 1.0"),
    *_make_name_templates(
        "epl", "Eclipse Public License", "SPDX-License-Identifier: EPL"
    ),
    *_make_name_templates("gpl", "GNU GPL", "SPDX-License-Identifier: GPL"),
    *_make_name_templates("isc", "ISC License", "SPDX-License-Identifier: ISC"),
    *_make_name_templates(
        "lgpl", "Lesser General Public License", "SPDX-License-Identifier: LGPL"
    ),
    *_make_name_templates("mit", "MIT Licence", "SPDX-License-Identifier: MIT"),
    *_make_name_templates(
        "mpl", "Mozilla Public License", "SPDX-License-Identifier: MPL"
    ),
    *_make_name_templates("rights-reserved", "All rights reserved"),
)

# The standard grant text or file header of each licence.
NOTICES = (
    Template(
        "apache",
        """Licensed under the {{Apache License}}, Version 2.0 (the "License"); you may not use this
        file except in compliance with the License. You may obtain a copy of the License at""",
    ),
    Template(
        "bsd",
        """{{Redistribution and use in source and binary forms}}, with or without modification,
        {{are permitted}} provided that the following conditions are met""",
    ),
    Template(
        "gpl",
        """This program is free software: you can redistribute it and/or modify it under the terms
        of the {{GNU General Public License}} as published by the Free Software Foundation""",
    ),
    Template(
        "isc",
        """{{Permission to use, copy, modify}}, and/or distribute this software for any purpose
        {{with or without fee is hereby granted}}, provided that the above copyright notice and
        this permission notice appear in all copies.""",
    ),
    Template(
        "mit",
        """{{Permission is hereby granted, free of charge}}, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        {{without restriction}}, including without limitation the rights to use, copy, modify,
        merge, publish, distribute, sublicense, and/or sell copies of the Software""",
    ),
    Template(
        "mpl",
        """This Source Code Form is subject to the terms of the {{Mozilla Public License}}, v. 2.0.
        If a copy of the MPL was not distributed with this file, You can obtain one at""",
    ),
    Template(
        "unlicense",
        """This is {{free and unencumbered software}} released into the {{public domain}}. Anyone
        is free to copy, modify, publish, use, compile, sell, or distribute this software""",
    ),
    Template(
        "zlib",
        """Permission is granted to anyone to use this software for any purpose, {{including
        commercial applications}}, and to {{alter it and redistribute it freely}}""",
    ),
)

TEMPLATES = (*COMMON_NAMES, *OTHER_NAMES, *NOTICES)
