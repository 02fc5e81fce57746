"""Training examples, calibration examples and matching templates for the license classifier."""

# License names by family.
NAMES = {
    "agpl": ("GNU Affero General Public License", "GNU AGPL", "AGPL License"),
    "apache": ("Apache License", "Apache Software License"),
    "artistic": ("Artistic License", "Perl Artistic License"),
    "bsd": ("BSD License", "BSD 3-Clause License", "BSD-style license"),
    "cc-by": (
        "CC BY 4.0",
        "Creative Commons Attribution License",
        "Attribution 4.0 International",
    ),
    "cc-by-nc": (
        "CC BY-NC 4.0",
        "CC BY-NC-ND 4.0",
        "CC BY-NC-SA 4.0",
        "Creative Commons Attribution-NonCommercial",
    ),
    "cc-by-nd": ("CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives"),
    "cc-by-sa": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike"),
    "epl": ("Eclipse Public License", "EPL License"),
    "gfdl": ("GNU Free Documentation License", "GNU FDL"),
    "gpl": ("GNU General Public License", "GNU GPL", "GPL License"),
    "isc": ("ISC License", "ISC-style license"),
    "lgpl": (
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "GNU LGPL",
    ),
    "mit": ("MIT License", "Expat License"),
    "mpl": ("Mozilla Public License", "MPL License"),
    "public-domain": ("CC0 1.0 Universal", "Public Domain Dedication"),
}

# Short identifiers used in package manifests and SPDX expressions, without version suffixes.
IDENTIFIERS = {
    "agpl": ("AGPL",),
    "apache": ("Apache",),
    "artistic": ("Artistic",),
    "bsd": ("BSD",),
    "cc-by-nc": ("CC-BY-NC",),
    "cc-by-nd": ("CC-BY-ND",),
    "cc-by-sa": ("CC-BY-SA",),
    "epl": ("EPL",),
    "gfdl": ("GFDL",),
    "gpl": ("GPL",),
    "isc": ("ISC",),
    "lgpl": ("LGPL",),
    "mit": ("MIT",),
    "mpl": ("MPL",),
    "proprietary": ("Proprietary",),
    "public-domain": ("CC0", "Unlicense"),
}

# Format strings for notices that use a license name.
PHRASINGS = (
    "{}",
    "License: {}",
    "Licensed under {}.",
    "Released under the {}.",
    "This work is licensed under the {}, version 2.0 or any later version.",
    "Distributed under the terms of the {}. See the file LICENSE for details.",
    "Copyright the authors. All rights reserved. Use of this source code is governed by the {}.",
    "This program is free software; you can redistribute it and/or modify it under the {}.",
    "You may use, copy and distribute this software under the terms and conditions of the {}.",
    "Text is available under the {}; additional terms may apply.",
)

# Format strings for notices that use a short identifier.
SHORT_PHRASINGS = (
    "SPDX-License-Identifier: {}",
    "SPDX-License-Identifier: {}-2.0-only",
    "Licensed under {}",
    "Licensed under {}-2.0",
    "This package is distributed under {}.",
    "Released under {}v3 or later",
    "The source code is available under {} 2.0.",
    "{} licensed",
)

# Format strings for dual-license notices, taking two names or two short identifiers.
DUAL_LICENSE_PHRASING = (
    "You may use this file under either the {} or the {}, at your option."
)
SHORT_DUAL_LICENSE_PHRASING = "SPDX-License-Identifier: {} OR {}-2.0"

# Templates that confirm a short identifier. `GAP` is a wildcard that matches any words.
GAP = "..."
SHORT_TEMPLATES = (
    "License: ... {}",
    "licensed under ... {}",
    "released under ... {}",
    "distributed under ... {}",
    "under {} 2.0",
    "{} 2.0 license",
    "{} licensed",
)

# Distinctive clauses from published license texts and all-rights-reserved notices.
CLAUSES = {
    "apache": ("You may not use this file except in compliance with the License.",),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, "
        "are permitted provided that the following conditions are met",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose "
        "with or without fee is hereby granted",
    ),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy "
        "of this software and associated documentation files",
    ),
    "mpl": (
        "If a copy of the MPL was not distributed with this file, You can obtain one",
    ),
    "proprietary": (
        "All rights reserved.",
        "Copyright the publisher. All rights reserved.",
        "No part of this publication may be reproduced without prior written permission.",
        "Unauthorized copying of this file is strictly prohibited.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
        "is in the public domain",
    ),
}

# Synthetic sentences that use license or contract vocabulary but identify no license family.
HARD_NEGATIVES = (
    "She lost her driving license and was released under supervision.",
    "The general public may use the library free of charge.",
    "Researchers at MIT released a new version of the software.",
    "The Apache web server is distributed with most systems.",
    "All seats are reserved, and human rights are the subject of this work.",
    "A gnu is an antelope, and the lesser kudu is another.",
    "The House of Commons debated creative work and international attribution of blame.",
    "Mozilla and BSD are named in the source code of this program.",
    "Licensed under the laws of the state to sell spirits to the public.",
    "Please cc me on any later copy of the file.",
    "The domain of this publication is universal suffrage.",
    "SPDX-License-Identifier: NONE",
    "You may not copy, modify or distribute the work except as this License provides.",
    "Any use of the software in source or binary form is subject to the following conditions.",
    "Each party is hereby granted the rights that are set out in this License, without charge.",
    "If you distribute a copy, you must provide the source code and the associated documentation.",
    "The software is provided without warranty of any kind, and is fit for no particular purpose.",
    "A person obtaining permission under these terms must be in compliance with them.",
    "Nothing in this file or in any later version of the License limits the rights of the authors.",
    "Modification and redistribution are permitted only if all conditions of the License are met.",
    "If a copy of the notice was not distributed with the work, you can obtain one for a fee.",
    "A notice of copyright must be written in every part of the work that is reproduced.",
)

# Synthetic sentences in which a license name or identifier is negated or has another meaning.
DECOYS = (
    "This file is not licensed under the GNU General Public License.",
    "These pictures are no longer available under CC BY 4.0.",
    "The Apache 2.4 web server runs on BSD 4.4 and is started from a file.",
    "The pump delivers 5 cc by 2 o'clock.",
    "MIT and ISC published a study on the use of software.",
    "With some artistic freedom, an expat wrote of the eclipse.",
)

# Examples held out from training and used to calibrate the classifier's probabilities.
HELD_OUT_PHRASINGS = (
    "Except where noted, the content of this site is provided under a {}.",
    "We publish our tools subject to the {} and welcome patches.",
    "Image by a visitor, {}",
    "A copy of the {} should have come with this library.",
)
HELD_OUT_SHORT_PHRASINGS = (
    '"license": "{}-1.0"',
    "Our plugin is open source, licensed under the {}.",
)
HELD_OUT_HARD_NEGATIVES = (
    "The bar lost its license after a complaint from the public.",
    "MIT offers a free course on general relativity.",
    "An Apache elder spoke at the public library.",
    "The documentation of this software is a creative mess.",
    "We compare the GPL with other ways to pay for software.",
    "Every table in the house was reserved.",
    "This License ends if you fail to comply with any of its conditions.",
    "The prisoner was released under the terms of an international treaty.",
)
