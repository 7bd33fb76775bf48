"""Give files that a job has just written their final names.

Spark's writers commit part files under names of their own.  Where readers
expect one named file, for each date say, the part is renamed afterwards:
a metadata operation on the file system the files are on.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

# Files renamed at the same time.
CALLS = 16


def publish_files(spark: SparkSession, staged: str, target: str, name: Callable[[str], str]) -> list[str]:
    """Move every data file under ``staged``, a folder this job wrote, into ``target``.

    ``name`` turns a file's path below ``staged`` into its path below
    ``target``.  A file already there under that name is replaced; all
    others stay.  Returns the new names.
    """
    hadoop = spark._jvm.org.apache.hadoop.fs
    root = hadoop.Path(staged)
    files = root.getFileSystem(spark._jsc.hadoopConfiguration())
    base = files.getFileStatus(root).getPath().toString().rstrip("/") + "/"
    found, listing = [], files.listFiles(root, True)
    while listing.hasNext():
        path = listing.next().getPath()
        if not path.getName().startswith(("_", ".")):
            found.append(path)

    def publish(path) -> str:
        new = name(path.toString()[len(base):])
        to = hadoop.Path(f"{target.rstrip('/')}/{new}")
        files.mkdirs(to.getParent())
        if files.exists(to):
            files.delete(to, False)
        if not files.rename(path, to):
            raise OSError(f"could not rename {path} to {to}")
        return new

    # Each file takes several short calls to the file system, which wait for each other if made in turn.
    with ThreadPoolExecutor(CALLS) as calls:
        return sorted(calls.map(publish, found))
