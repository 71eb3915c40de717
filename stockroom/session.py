"""Session-level helpers: where jobs may write scratch tables, and filesystem calls made
through the JVM so they work on any Hadoop-compatible store (local, HDFS, object stores)."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Only when the setting is absent in a local session is a folder of our own chosen and
    recorded in the session, so every later call agrees on it. On a cluster that is an error,
    as executors would write to disks of their own.
    """
    base = spark.conf.get(CHECKPOINT_CONF, None)
    if not base:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError(f"{CHECKPOINT_CONF} must name a folder that all executors share")
        base = tempfile.mkdtemp(prefix="stockroom-")
        spark.conf.set(CHECKPOINT_CONF, base)
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder below the shared folder for one job run."""
    return f"{shared_dir(spark)}/stockroom/{name}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def qualify(spark: SparkSession, path: str) -> str:
    """Fully qualified URI of a path, as Spark reports it in ``_metadata.file_path``."""
    fs, p = _fs(spark, path)
    return fs.makeQualified(p).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def exists_many(spark: SparkSession, paths: list[str]) -> list[bool]:
    """Whether each path exists, in one filesystem call where possible."""
    if not paths:
        return []
    af = _arrow_fs(paths[0])
    if af is None:
        return [exists(spark, p) for p in paths]
    import pyarrow.fs as pafs
    fs, _ = af
    local = [(_arrow_fs(p) or (None, p))[1] for p in paths]
    return [i.type != pafs.FileType.NotFound for i in fs.get_file_info(local)]


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Publish a finished folder under its final name in one rename."""
    fs, p = _fs(spark, src)
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(dst)
    fs.mkdirs(target.getParent())
    if not fs.rename(p, target):
        raise OSError(f"rename failed: {src} -> {dst}")


def _arrow_fs(path: str):
    """A pyarrow filesystem for ``path`` and the path inside it, or None when pyarrow has
    no filesystem for the scheme (the Hadoop API is used then)."""
    import pyarrow.fs as pafs
    if "://" not in path:
        return pafs.LocalFileSystem(), path[len("file:"):] if path.startswith("file:") else path
    scheme = path.split("://", 1)[0]
    try:
        return pafs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1) if scheme == "s3a" else path)
    except Exception:  # unknown scheme: fall back to the Hadoop API
        return None


def list_tree_meta(spark: SparkSession, root: str) -> list[tuple[str, int, int]]:
    """(relative path, size, modification time in ms) of every file below ``root``,
    empty files included, from one recursive listing call."""
    af = _arrow_fs(root)
    if af is not None:
        import pyarrow.fs as pafs
        fs, base = af
        base = base.rstrip("/")
        try:
            infos = fs.get_file_info(pafs.FileSelector(base, recursive=True, allow_not_found=True))
        except FileNotFoundError:
            return []
        return sorted((i.path[len(base) + 1:], int(i.size), int(i.mtime_ns // 1_000_000))
                      for i in infos if i.type == pafs.FileType.File)
    qbase = qualify(spark, root).rstrip("/") + "/"
    fs, p = _fs(spark, root)
    it = fs.listFiles(p, True)
    out = []
    while it.hasNext():
        st = it.next()
        out.append((str(st.getPath().toString())[len(qbase):], int(st.getLen()),
                    int(st.getModificationTime())))
    return sorted(out)


def glob_files(spark: SparkSession, pattern: str) -> list[str]:
    """Qualified paths of the files matching a glob, in path order (metadata only).

    Wildcards match within one path segment, as in a shell glob.
    """
    import fnmatch
    parts = pattern.rstrip("/").split("/")
    fixed = next((i for i, seg in enumerate(parts) if any(ch in seg for ch in "*?[")), len(parts))
    if fixed == len(parts):
        return [qualify(spark, pattern)] if exists(spark, pattern) else []
    base = "/".join(parts[:fixed])
    rest = parts[fixed:]
    prefix = qualify(spark, base).rstrip("/")
    out = []
    for rel, _, _ in list_tree_meta(spark, base):
        segs = rel.split("/")
        if len(segs) == len(rest) and all(fnmatch.fnmatchcase(s, r) for s, r in zip(segs, rest)):
            out.append(f"{prefix}/{rel}")
    return sorted(out)


def list_dirs(spark: SparkSession, pattern: str) -> list[str]:
    """Qualified paths of the folders matching a glob whose last segment is the only one
    with wildcards (``root/v=*``)."""
    import fnmatch
    base, last = pattern.rstrip("/").rsplit("/", 1)
    af = _arrow_fs(base)
    if af is not None:
        import pyarrow.fs as pafs
        fs, b = af
        try:
            infos = fs.get_file_info(pafs.FileSelector(b.rstrip("/"), recursive=False,
                                                       allow_not_found=True))
        except FileNotFoundError:
            return []
        prefix = qualify(spark, base).rstrip("/")
        return sorted(f"{prefix}/{i.base_name}" for i in infos
                      if i.type == pafs.FileType.Directory and fnmatch.fnmatchcase(i.base_name, last))
    fs, p = _fs(spark, pattern)
    statuses = fs.globStatus(p)
    if statuses is None:
        return []
    return sorted(str(s.getPath().toString()) for s in statuses if s.isDirectory())


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write one small text file (a manifest or a marker) from the driver."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    if not exists(spark, path):
        return None
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    jvm = spark.sparkContext._jvm
    try:
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")
