"""Access shared storage from within a task, for formats that Spark cannot read or write."""

from urllib.parse import urlsplit

from pyarrow import fs

# Maps Hadoop URI schemes to their Arrow equivalents where they differ.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop-style (unescaped) URI."""
    scheme = urlsplit(uri).scheme
    location = uri.removeprefix(f"{scheme}:")
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), location.removeprefix("//")
    return fs.FileSystem.from_uri(f"{ARROW_SCHEMES.get(scheme, scheme)}:{location}")
