"""Binary files in the folder that the session's machines share.

Tasks write a file under a name of its own for each attempt and report the
name with their rows, so a repeated or lost task leaves at most an unused file
and never a torn one that a reader could take for whole.
"""

from __future__ import annotations

import re
import uuid

from pyarrow import fs


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a local path or of a URI that pyarrow can reach
    (``file:``, ``hdfs:``, ``s3:``, ``gs:``)."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", uri))


def new_name(label: str) -> str:
    return f"{label}-{uuid.uuid4().hex}"
