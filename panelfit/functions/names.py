"""Column expressions for file stems, paths and parameter names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def fit_stem(brand_id, name) -> Column:
    """``<brand_id>_<name>`` with every space and '/' in the name turned into
    '_'; everything else (case, accents, '&') is kept.  NULL without a name."""
    clean = F.translate(_c(name), " /", "__")
    return F.concat(_c(brand_id).cast("string"), F.lit("_"), clean)


def named_stem(brand_id, stem) -> Column:
    """The stem under which a fit is stored: its own, or ``<brand_id>_`` for a
    fit without a name, so that such fits neither meet nor get lost."""
    return F.coalesce(_c(stem), F.concat(_c(brand_id).cast("string"), F.lit("_")))


def stored_path(path) -> Column:
    """``path`` with a file name that file systems accept: the stem of a name over 255 bytes is
    cut and ends in its hash, so two never become one and a fit's files keep one stem."""
    folder, stem, ending = (F.regexp_extract(_c(path), r"(?s)^(.*/)?([^/]*?)(\.[^./]*)?$", i) for i in (1, 2, 3))
    cut = F.concat(folder, F.substring(stem, 1, 50), F.lit("-"), F.substring(F.sha2(stem, 256), 1, 32), ending)
    return F.when(F.octet_length(stem) > 250, cut).otherwise(_c(path))


def path_dir(path) -> Column:
    """Text before the last '/' ('' when there is none)."""
    return F.regexp_extract(_c(path), r"^(.*)/[^/]*$", 1)


def path_file(path) -> Column:
    """Text after the last '/'."""
    return F.regexp_extract(_c(path), r"([^/]*)$", 1)


def file_stem(file) -> Column:
    """File name without its last '.' and what follows."""
    f = _c(file)
    return F.when(F.instr(f, ".") > 0, F.regexp_extract(f, r"^(.*)\.[^.]*$", 1)).otherwise(f)


def path_parts(path) -> dict:
    """Directory, file, stem, category (last folder) and the sibling draws
    path ``<dir>/<stem>.csv`` of a model input path."""
    d = path_dir(path)
    f = path_file(path)
    stem = file_stem(f)
    return {
        "dir": d,
        "file": f,
        "stem": stem,
        "thg_category": F.regexp_extract(d, r"([^/]*)$", 1),
        "draws_path": F.concat(d, F.lit("/"), stem, F.lit(".csv")),
    }


def chain_file_parts(path) -> dict:
    """Category, stem and chain number of ``<dir>/<category>/<stem>_<chain>.csv``;
    the chain is the digits after the last '_'."""
    f = path_file(path)
    return {
        "thg_category": F.regexp_extract(path_dir(path), r"([^/]*)$", 1),
        "stem": F.regexp_extract(f, r"^(.*)_[0-9]+\.csv$", 1),
        "chain": F.regexp_extract(f, r"_([0-9]+)\.csv$", 1).cast("int"),
    }


def parameter_base(name) -> Column:
    """``upc_level.3`` -> ``upc_level``."""
    return F.regexp_extract(_c(name), r"^([^.]*)\.[0-9]+$", 1)


def parameter_index(name) -> Column:
    """``upc_level.3`` -> 3; NULL unless the name has exactly one '.' followed
    by a positive whole number."""
    idx = F.regexp_extract(_c(name), r"^[^.]*\.([0-9]+)$", 1)
    as_int = idx.try_cast("int")
    return F.when(as_int > 0, as_int)


def relative_file_path(file_uri, root: str) -> Column:
    """Path of a scanned file (``_metadata.file_path``, a percent-encoded URI)
    relative to ``root``, decoded back to plain text.  A literal '+' stays '+'."""
    decoded = F.try_url_decode(F.regexp_replace(_c(file_uri), r"\+", "%2B"))
    local = F.regexp_replace(decoded, r"^file:(//)?", "")
    base = root.rstrip("/")
    local_base = base.split(":", 1)[1].lstrip("/") if base.startswith("file:") else base
    local_base = ("/" + local_base.lstrip("/")) if base.startswith("file:") else local_base
    as_uri = F.when(decoded.startswith(base + "/"), F.substring(decoded, len(base) + 2, 1 << 30))
    as_local = F.when(local.startswith(local_base + "/"), F.substring(local, len(local_base) + 2, 1 << 30))
    return F.coalesce(as_uri, as_local, local)
