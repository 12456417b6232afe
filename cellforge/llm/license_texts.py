"""Wordings by which a text states its licence: notices and short statements, by SPDX identifier.

What sets a licence apart from others (its name, version or variant) stands between asterisks.
"""

#: Identifier, name, abbreviation and version of the licences that share one notice.
GNU = (
    ("GPL-2.0", "General Public License", "GPL", "2"),
    ("GPL-3.0", "General Public License", "GPL", "3"),
    ("LGPL-2.0", "Library General Public License", "LGPL", "2"),
    ("LGPL-2.1", "Lesser General Public License", "LGPL", "2.1"),
    ("LGPL-3.0", "Lesser General Public License", "LGPL", "3"),
    ("AGPL-3.0", "Affero General Public License", "AGPL", "3"),
)
GNU_WORDINGS = (
    """This program is free software: you can redistribute it and/or modify it under the terms of the *GNU {name}* as published by
the Free Software Foundation, either version *{version}* of the License, or (at your option) any later version.""",
    """This program is free software: you can redistribute it and/or modify it under the terms of the *GNU {name} {version}* as
published by the Free Software Foundation.""",
    "This work is licensed under the *GNU {name} {version}*.",
    *(f"{verb} under the *{{abbreviation}}{mark}*." for verb in ("Licensed", "Released")
      for mark in (" {version}", " {version}.0", " v{version}", "v{version}")),
)
#: Each variant's name, and how it was spelt before version 4.0.
COMMONS = {
    "BY": ("Attribution",),
    "BY-SA": ("Attribution-ShareAlike", "Attribution-Share Alike"),
    "BY-NC": ("Attribution-NonCommercial",),
    "BY-ND": ("Attribution-NoDerivatives", "Attribution-NoDerivs", "Attribution-No Derivative Works"),
    "BY-NC-SA": ("Attribution-NonCommercial-ShareAlike", "Attribution-NonCommercial-Share Alike"),
    "BY-NC-ND": ("Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs", "Attribution-NonCommercial-No Derivative Works"),
}
COMMONS_VERSIONS = {"4.0": "International", "3.0": "Unported", "2.5": "Generic", "2.0": "Generic", "1.0": "Generic"}

NOTICES = (
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission
notice shall be included in all copies or substantial portions of the Software."""),
    ("MIT", "Released under the *MIT* License."),
    ("MIT", "Licensed under the *MIT* License."),
    ("MIT-0", "Released under the *MIT 0* License."),
    ("MIT-0", "Licensed under the *MIT 0* License."),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("HPND", """Permission to use, copy, modify, and distribute this software and its *documentation* for any purpose and without fee is
hereby granted, provided that the above copyright notice appear in all copies and that both that copyright notice and this
permission notice appear in supporting documentation."""),
    ("BSD-4-Clause", """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list
of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
All *advertising* materials mentioning features or use of this software must display the following acknowledgement: This
product includes software developed by the copyright holder. Neither the name of the copyright holder nor the names of its
contributors may be used to *endorse* or promote products derived from this software without specific prior written permission."""),
    ("BSD-3-Clause", """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list
of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
Neither the name of the copyright holder nor the names of its contributors may be used to *endorse* or promote products derived
from this software without specific prior written permission."""),
    ("BSD-2-Clause", """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list
of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""),
    *((f"BSD-{n}-Clause", f"{verb} under the *{name}* License.") for n in (2, 3, 4)
      for verb in ("Licensed", "Released") for name in (f"BSD {n} Clause", f"{n} Clause BSD")),
    ("Apache-2.0", """Licensed under the *Apache* License, Version *2.0* (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""),
    ("Apache-2.0", "Licensed under the *Apache* License, Version *2.0*."),
    *((license, wording.format(name=name, abbreviation=abbreviation, version=version))
      for license, name, abbreviation, version in GNU for wording in GNU_WORDINGS),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the *Mozilla* Public License, v. *2.0*. If a copy of the MPL was
not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    ("MPL-1.1", "The contents of this file are subject to the *Mozilla* Public License Version *1.1*."),
    ("EPL-1.0", """This program and the accompanying materials are made available under the terms of the *Eclipse* Public License v *1.0* which
accompanies this distribution."""),
    ("EPL-2.0", """This program and the accompanying materials are made available under the terms of the *Eclipse* Public License *2.0* which is
available at"""),
    ("BSL-1.0", "Distributed under the *Boost* Software License, Version *1.0*."),
    ("OFL-1.1", "This Font Software is licensed under the SIL *Open Font* License, Version *1.1*."),
    ("Unlicense", "This is free and *unencumbered* software released into the *public domain*."),
    ("Zlib", """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for
any damages arising from the use of this software. Permission is granted to anyone to use this software for any purpose,
including commercial applications, and to alter it and redistribute it freely."""),
    *((f"CC-{kind}-{version}", f"This work is licensed under a *Creative Commons {name} {version}* {scope} License.")
      for version, scope in COMMONS_VERSIONS.items() for kind, names in COMMONS.items() for name in names),
    *((f"CC-{kind}-{version}", f"Licensed under *CC {kind} {version}*.") for version in COMMONS_VERSIONS for kind in COMMONS),
    ("CC0-1.0", "Licensed under *CC0* 1.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
)
