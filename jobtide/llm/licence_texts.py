"""Reference texts used to train the licence classifier and confirm its predictions."""

# Common names and excerpts from the standard notice of each licence family.
TEMPLATES = {
    "AGPL": (
        "GNU Affero General Public License",
        "GNU AGPL",
        "SPDX-License-Identifier: AGPL",
    ),
    "Apache": (
        "Apache License",
        "Apache License, Version 2.0",
        "Apache 2.0 license",
        "SPDX-License-Identifier: Apache-2.0",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "BSD": (
        "BSD License",
        "BSD 2-Clause",
        "BSD 3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    "CC-BY": (
        "CC BY 3.0",
        "CC BY 4.0",
        "Creative Commons Attribution License",
        "Creative Commons Attribution 4.0 International",
    ),
    "CC-BY-NC": (
        "CC BY-NC",
        "CC BY-NC 4.0",
        "CC BY-NC-ND 4.0",
        "CC BY-NC-SA 3.0",
        "Creative Commons Attribution-NonCommercial",
    ),
    "CC-BY-ND": (
        "CC BY-ND",
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives",
    ),
    "CC-BY-SA": (
        "CC BY-SA",
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike",
    ),
    "GPL": (
        "GNU General Public License",
        "GNU GPL",
        "SPDX-License-Identifier: GPL",
    ),
    "ISC": (
        "ISC License",
        "SPDX-License-Identifier: ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ),
    "LGPL": (
        "GNU Lesser General Public License",
        "GNU LGPL",
        "SPDX-License-Identifier: LGPL",
    ),
    "MIT": (
        "MIT License",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files",
    ),
    "MPL": (
        "Mozilla Public License",
        "SPDX-License-Identifier: MPL-2.0",
        "If a copy of the MPL was not distributed with this file",
    ),
    "proprietary": (
        "All rights reserved",
        "Alle Rechte vorbehalten",
        "Todos los derechos reservados",
        "Tous droits réservés",
    ),
    "public-domain": (
        "CC0 1.0",
        "dedicated to the public domain",
        "This is free and unencumbered software released into the public domain",
    ),
}

# Generic notice formats with a placeholder for any licence name.
NOTICE_FORMATS = (
    "{}",
    "License: {}",
    "Licensed under {}.",
    "Released under the {}.",
    "Copyright (c) 2020 the authors. {}.",
    "This work is licensed under the {}, version 3.",
    "Distributed under the terms of the {}; see the file for details.",
    "This program is free software: you can redistribute it and/or modify it under the terms of the"
    " {} as published by the Free Software Foundation, either version 2 of the License, or (at your"
    " option) any later version.",
)

# Hard negatives labelled "unknown": unsupported licences and everyday uses of the same words.
DISTRACTORS = (
    "Artistic License 2.0",
    "Boost Software License 1.0",
    "Eclipse Public License",
    "Open Font License",
    "same license as the original",
    "She studied at MIT and got her driving license there",
    "The Apache web server was updated to version 2.0",
    "The park is open to the general public free of charge",
    "All seats are reserved, and passengers know their rights",
    "Send a copy in cc by mail to any person with permission",
    "The gnu is an antelope, and the commons are a creative place",
    "BSD and GNU tools are distributed in source or binary form",
)
