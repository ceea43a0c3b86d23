"""Reference texts used to train the license classifier and confirm its predictions."""

# Standard notices and opening clauses of public licenses, keyed by license family.
TEMPLATES = {
    "Apache": [
        "Licensed under the Apache License, Version 2.0",
        "Apache License 2.0",
        "SPDX-License-Identifier: Apache-2.0",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements",
    ],
    "MIT": [
        "under the MIT License",
        "The MIT License (MIT)",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ],
    "BSD": [
        "under the BSD License",
        "BSD 2-Clause License",
        "BSD 3-Clause License",
        "SPDX-License-Identifier: BSD",
        "Use of this source code is governed by a BSD-style license",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ],
    "ISC": [
        "under the ISC License",
        "SPDX-License-Identifier: ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ],
    "MPL": [
        "under the Mozilla Public License",
        "SPDX-License-Identifier: MPL",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ],
    "GPL": [
        "under the GNU General Public License",
        "GNU General Public License, version 2",
        "GNU General Public License, version 3",
        "under the GNU GPL",
        "SPDX-License-Identifier: GPL",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation",
    ],
    "LGPL": [
        "under the GNU Lesser General Public License",
        "GNU Lesser General Public License, version 3",
        "under the GNU LGPL",
        "SPDX-License-Identifier: LGPL",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
        "published by the Free Software Foundation",
    ],
    "AGPL": [
        "under the GNU Affero General Public License",
        "GNU Affero General Public License, version 3",
        "under the GNU AGPL",
        "SPDX-License-Identifier: AGPL",
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as "
        "published by the Free Software Foundation",
    ],
    "CC-BY": [
        "under CC BY 4.0",
        "under CC BY 3.0",
        "Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-SA": [
        "under CC BY-SA",
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "CC-BY-NC": [
        "under CC BY-NC",
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ],
    "CC-BY-ND": [
        "under CC BY-ND",
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ],
    "public-domain": [
        "CC0 1.0 Universal",
        "dedicated to the public domain",
        "This is free and unencumbered software released into the public domain",
    ],
    "proprietary": [
        "All rights reserved",
        "Unauthorized copying of this file, via any medium, is strictly prohibited",
        "No part of this publication may be reproduced without the prior written permission of the publisher",
    ],
}

# Common prefixes for notices that start with "under".
NOTICE_PREFIXES = [
    "Licensed",
    "Released",
    "Distributed",
    "Available",
    "This work is licensed",
    "This file is published",
]

# Sentences that resemble a license notice but belong to none of the families.
HARD_NEGATIVES = [
    "Licensed under the terms of a separate agreement",
    "This work is licensed under the following conditions",
    "Released under the license of the publisher",
    "Distributed under the Example Public License, version 2",
    "SPDX-License-Identifier: LicenseRef-Example",
    "You may obtain a copy of the report free of charge",
    "The park is open to the general public",
    "The Apache web server released version 2.0",
    "She studied at MIT and has a driving license",
    "All seats are reserved and all rights are equal",
    "The GNU project and the Free Software Foundation publish software",
    "Creative Commons is an international organization",
    "BSD and Mozilla are known to the public",
]
