"""Templates for common licences, keyed by SPDX identifier: short declarations and the published notice."""

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def _short_notices(*names: str) -> tuple[str, ...]:
    return tuple(f"Licensed under the {name}" for name in names)


def _gnu_notices(name: str, short_name: str, version: str) -> tuple[str, ...]:
    return (
        *_short_notices(
            f"GNU {name}, version {version}",
            f"{short_name} {version}",
            f"{short_name}v{version}",
        ),
        f"""This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as
        published by the Free Software Foundation, either version {version} of the License, or (at your option) any
        later version.""",
    )


def _creative_commons_notices(terms: str, code: str) -> tuple[str, ...]:
    return _short_notices(
        f"Creative Commons {terms} 4.0 International License", f"CC {code} 4.0"
    )


_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the
    above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution."""
_BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
    or promote products derived from this software without specific prior written permission."""

TEMPLATES: dict[str, tuple[str, ...]] = {
    "MIT": (
        *_short_notices("MIT License"),
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
        and to permit persons to whom the Software is furnished to do so, subject to the following conditions:""",
    ),
    "ISC": (
        *_short_notices("ISC License"),
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    "BSD-2-Clause": (*_short_notices("BSD 2-Clause License"), _BSD_CONDITIONS),
    "BSD-3-Clause": (
        *_short_notices("BSD 3-Clause License"),
        f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT}",
        _BSD_ENDORSEMENT,
    ),
    "Apache-2.0": (
        *_short_notices("Apache License, Version 2.0", "Apache 2.0 License"),
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    ),
    "MPL-2.0": (
        *_short_notices("Mozilla Public License, Version 2.0"),
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "GPL-2.0": _gnu_notices("General Public License", "GPL", "2"),
    "GPL-3.0": _gnu_notices("General Public License", "GPL", "3"),
    "LGPL-2.1": _gnu_notices("Lesser General Public License", "LGPL", "2.1"),
    "LGPL-3.0": _gnu_notices("Lesser General Public License", "LGPL", "3"),
    "AGPL-3.0": _gnu_notices("Affero General Public License", "AGPL", "3"),
    "CC-BY-4.0": _creative_commons_notices("Attribution", "BY"),
    "CC-BY-SA-4.0": _creative_commons_notices("Attribution-ShareAlike", "BY-SA"),
    "CC-BY-ND-4.0": _creative_commons_notices("Attribution-NoDerivatives", "BY-ND"),
    "CC-BY-NC-4.0": _creative_commons_notices("Attribution-NonCommercial", "BY-NC"),
    "CC-BY-NC-SA-4.0": _creative_commons_notices(
        "Attribution-NonCommercial-ShareAlike", "BY-NC-SA"
    ),
    "CC-BY-NC-ND-4.0": _creative_commons_notices(
        "Attribution-NonCommercial-NoDerivatives", "BY-NC-ND"
    ),
    "CC0-1.0": (
        *_short_notices("CC0 1.0"),
        "CC0 1.0 Universal Public Domain Dedication",
    ),
    "Unlicense": (
        *_short_notices("Unlicense"),
        "This is free and unencumbered software released into the public domain.",
    ),
    ALL_RIGHTS_RESERVED: ("All rights reserved.",),
}
