"""Wordings of common licence notices, by label.

Words in braces tell a notice from its relatives.
"""

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""

BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

APACHE_2 = """Licensed under the {Apache License, Version 2.0} (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""

# The GNU licences' notices differ in name and version.
GNU = """This {kind} is free software: you can redistribute it and/or modify it under the terms of the {{GNU {name}
License}} as published by the Free Software Foundation, either {{version {version}}} of the License, or (at your option)
any later version. This {kind} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even
the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."""

MPL_2 = """This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}. If a copy of the MPL was
not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""

NOTICES = {
    "mit-text": [MIT, "Released under the MIT License."],
    "isc-text": [ISC],
    "bsd-text": [BSD],
    "apache-2.0": [APACHE_2, "Licensed under the {Apache License, Version 2.0}."],
    "mpl-2.0": [MPL_2],
} | {
    label: [GNU.format(kind=kind, name=name, version=version),
            f"This work is licensed under the {{GNU {name} License, version {version}}}."]
    for label, kind, name, version in [
        ("gpl-2.0", "program", "General Public", "2"), ("gpl-3.0", "program", "General Public", "3"),
        ("lgpl-2.1", "library", "Lesser General Public", "2.1"), ("lgpl-3.0", "library", "Lesser General Public", "3"),
        ("agpl-3.0", "program", "Affero General Public", "3")]
} | {
    f"cc-{short.lower()}-4.0": [f"This work is licensed under a {{Creative Commons {name} 4.0}} International License.",
                                f"Licensed under {{CC {short} 4.0}}."]
    for short, name in [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
                        ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]
}

# Phrases that name a licence outright.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
