"""Error handling for job inputs."""

import re


class InputError(Exception):
    """Raised when an input is missing, unreadable or incomplete. The message names the input and the cause."""


def parse_unreadable_file_path(error: Exception) -> str | None:
    """Extract the path from a Spark ``FAILED_READ_FILE`` error in ``_metadata.file_path`` format, or return None."""
    match = re.search(r"FAILED_READ_FILE.*? reading file (\S+)\.\s", str(error))
    return match and re.sub("^([^/]+:)///", r"\1/", match[1])
