"""Texts by which licences are stated: (SPDX identifier, text).

Two names are not from SPDX: NOTICE is a bare reservation of rights, and BSD
one of the licences of that family whose conditions don't follow.
"""

# Creative Commons licences: elements of the code, and the name up to version 3.0 and since.
CREATIVE_COMMONS = (
    ("BY", "Attribution", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike", "Attribution-ShareAlike"),
    ("BY-NC", "Attribution-NonCommercial", "Attribution-NonCommercial"),
    ("BY-ND", "Attribution-NoDerivs", "Attribution-NoDerivatives"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivs", "Attribution-NonCommercial-NoDerivatives"),
)

# GNU licences: abbreviation, name, version as SPDX and as the licence writes it.
GNU = (
    ("GPL", "General Public License", "2.0", "2"),
    ("GPL", "General Public License", "3.0", "3"),
    ("LGPL", "Library General Public License", "2.0", "2"),
    ("LGPL", "Lesser General Public License", "2.1", "2.1"),
    ("LGPL", "Lesser General Public License", "3.0", "3"),
    ("AGPL", "Affero General Public License", "3.0", "3"),
)

_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met")
_BSD_KEEP_NOTICES = (
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
    "disclaimer in the documentation and/or other materials provided with the distribution.")
_BSD_ADVERTISING = ("All advertising materials mentioning features or use of this software must display the following "
                    "acknowledgement: This product includes software developed by the organization.")
_BSD_ENDORSEMENT = ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
                    "products derived from this software without specific prior written permission.")
_ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"


def _creative_commons() -> list[tuple[str, str]]:
    found = []
    for code, earlier, name in CREATIVE_COMMONS:
        for version in ("2.0", "2.5", "3.0", "4.0"):
            own = name if version == "4.0" else earlier
            found += [(f"CC-{code}-{version}", text) for text in (
                f"CC {code} {version}", f"Creative Commons {own} {version}", f"creativecommons.org/licenses/{code}/{version}")]
    return found


def _gnu() -> list[tuple[str, str]]:
    return [(f"{code}-{version}", text) for code, name, version, written in GNU for text in (
        f"{name} version {written}", f"{name} v{written}", f"GNU {code} version {written}", f"GNU {code} v{written}",
        f"version {written} of the GNU {name}", f"licenses/{code}-{version}",
        f"under the terms of the GNU {name} as published by the Free Software Foundation, either version {written} of the License")]


LICENSE_TEMPLATES = (
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "apache.org/licenses/LICENSE-2.0"),
    ("MIT", "under the MIT License"),
    ("MIT", "MIT License Copyright"),
    ("MIT", "opensource.org/licenses/MIT"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    *_gnu(),
    ("MPL-2.0", "Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MPL-2.0", "mozilla.org/MPL/2.0"),
    ("BSD", _BSD),
    ("BSD-2-Clause", "BSD 2-Clause"),
    ("BSD-2-Clause", "2-Clause BSD"),
    ("BSD-2-Clause", f"{_BSD} {_BSD_KEEP_NOTICES}"),
    ("BSD-3-Clause", "BSD 3-Clause"),
    ("BSD-3-Clause", "3-Clause BSD"),
    ("BSD-3-Clause", f"{_BSD} {_BSD_KEEP_NOTICES} {_BSD_ENDORSEMENT}"),
    ("BSD-4-Clause", f"{_BSD} {_BSD_KEEP_NOTICES} {_BSD_ADVERTISING} {_BSD_ENDORSEMENT}"),
    ("0BSD", _ISC),
    ("ISC", f"{_ISC}, provided that the above copyright notice and this permission notice appear in all copies"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("CC0-1.0", "creativecommons.org/publicdomain/zero/1.0"),
    *_creative_commons(),
    ("NOTICE", "All rights reserved"),
)
