"""Access archives from tasks on any filesystem Arrow supports, such as a mount, HDFS or S3."""

from urllib.parse import quote

from pyarrow import fs


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Spark path to an Arrow filesystem and the path within it."""
    scheme, separator, rest = path.partition(":/")
    scheme = {"s3a": "s3", "s3n": "s3"}.get(scheme, scheme)
    return fs.FileSystem.from_uri(scheme + separator + quote(rest, safe="/:@"))
