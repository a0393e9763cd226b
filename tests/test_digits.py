"""Digit images and embeddings: decoding, PCA, clustering and mixtures."""

from __future__ import annotations

import struct
import tracemalloc
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.functions.blocks import PIECE_ROWS, RowBlocks
from quarry.operators import encoder, reduction
from quarry.plans import digits
from quarry.sources.images import encoded_images, png_pixels
from quarry.sources.png import decode_grey8
from tests.oracle import duck


def _png(pixels: np.ndarray, filters: list[int]) -> bytes:
    """Encode a greyscale image with the given scanline filter per row (test helper)."""
    h, w = pixels.shape
    raw = bytearray()
    prior = np.zeros(w, dtype=int)
    for r in range(h):
        line = pixels[r].astype(int)
        kind = filters[r % len(filters)]
        out = []
        for i in range(w):
            a = line[i - 1] if i else 0
            b = prior[i]
            c = prior[i - 1] if i else 0
            if kind == 0:
                pred = 0
            elif kind == 1:
                pred = a
            elif kind == 2:
                pred = b
            elif kind == 3:
                pred = (a + b) // 2
            else:
                p = a + b - c
                pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
                pred = a if pa <= pb and pa <= pc else (b if pb <= pc else c)
            out.append((line[i] - pred) % 256)
        raw += bytes([kind]) + bytes(out)
        prior = line

    def chunk(kind, data):
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data))

    ihdr = struct.pack(">IIBBBBB", w, h, 8, 0, 0, 0, 0)
    return (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", ihdr) + chunk(b"IDAT", zlib.compress(bytes(raw)))
            + chunk(b"IEND", b""))


def test_png_round_trip_all_filters():
    rng = np.random.default_rng(0)
    img = rng.integers(0, 256, size=(28, 28)).astype(np.uint8)
    data = _png(img, [0, 1, 2, 3, 4])
    assert np.array_equal(decode_grey8(data), img)
    assert decode_grey8(data[:-20]) is None and decode_grey8(b"not a png") is None


def test_pixels_of_a_batch_are_one_array():
    img = np.random.default_rng(1).integers(0, 256, size=(28, 28)).astype(np.uint8)
    small, whole = _png(img[:5, :5], [0]), _png(img, [0, 2])
    # Made up for the test: a cut file, one that is no image, none at all and one of another size.
    out = png_pixels.func(pa.array([whole, whole[:-20], b"not a png", None, small, whole]))
    assert isinstance(out, pa.ListArray) and out.type.value_type == pa.int16()
    assert out.nbytes < 6 * (2 * 784 + 8)
    assert [v is not None for v in out.to_pylist()] == [True, False, False, False, False, True]
    assert out[0].as_py() == out[5].as_py() == img.ravel().tolist()


def test_images_are_decoded_once(spark, small_dir):
    plan = encoded_images(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("png_pixels(") == 1


def _pixels(data_dir, split="train"):
    rows = duck(f"SELECT image_id, label, split, image.bytes AS b FROM digit_images", data_dir)
    rows = rows.drop_duplicates("image_id")
    rows["px"] = rows.b.map(lambda b: decode_grey8(b))
    rows = rows[rows.px.notna()]
    rows = rows[rows.px.map(lambda p: p.shape == (28, 28))]
    if split:
        rows = rows[rows.split == split]
    return rows.sort_values("image_id"), np.stack(rows.px.map(lambda p: p.ravel().astype(float)))


def test_ingest_images(spark, data_root):
    data_dir = f"{data_root}/odd"
    out = digits.ingest_digit_images(spark, data_dir).toPandas()
    rows, _ = _pixels(data_dir, split=None)
    assert sorted(out.image_id) == sorted(rows.image_id)
    for r in out.head(20).itertuples():
        assert np.array_equal(np.ravel(np.stack([np.stack(x) for x in r.image2D])), np.asarray(r.image1D))


def test_covariance_and_pca(spark, mid_dir):
    rows, x = _pixels(mid_dir)
    cov = digits.digit_pixel_covariance(spark, mid_dir).toPandas()
    expected = np.cov(x, rowvar=False)
    got = np.zeros((784, 784))
    got[cov.pixel_i, cov.pixel_j] = cov.covariance
    iu = np.triu_indices(784)
    assert np.allclose(got[iu], expected[iu], rtol=1e-9, atol=1e-7)
    fit = digits.digit_pca_fit(spark, mid_dir).orderBy("component").toPandas()
    comps = np.stack(fit.loadings.map(np.asarray))
    assert np.allclose(comps @ comps.T, np.eye(6), atol=1e-9)
    assert (np.diff(fit.eigenvalue) <= 0).all()
    vals = np.linalg.eigvalsh(expected)[::-1][:6]
    assert np.allclose(fit.eigenvalue, vals, rtol=1e-9)
    for c in comps:
        assert c[np.argmax(np.abs(c))] > 0


def test_inverse_reprojects(spark, small_dir):
    coords = digits.digit_pca_transform(spark, small_dir).toPandas().set_index("image_id")
    inv = digits.digit_pca_inverse(spark, small_dir).toPandas().set_index("image_id")
    fit = digits.digit_pca_fit(spark, small_dir).orderBy("component").toPandas()
    comps, mean = np.stack(fit.loadings.map(np.asarray)), np.asarray(fit["mean"][0])
    for i in inv.index[:20]:
        again = (np.asarray(inv.reconstruction[i]) - mean) @ comps.T
        assert np.allclose(again, coords.coords[i], rtol=1e-7, atol=1e-6)


def test_kmeans_fixed_point(spark, mid_dir):
    out = digits.digit_kmeans(spark, mid_dir).toPandas()
    coords = digits.train_coords(spark, mid_dir).toPandas().set_index("image_id")
    x = np.stack(coords.loc[out.image_id].coords.map(np.asarray))
    centres = {}
    for cl, grp in out.groupby("cluster"):
        centres[cl] = np.asarray(grp.centre.iloc[0])
        assert np.allclose(x[out.cluster.to_numpy() == cl].mean(axis=0), centres[cl], atol=1e-9)
    assert len(centres) == 10
    table = np.stack([centres[k] for k in sorted(centres)])
    nearest = np.argmin(((x[:, None, :] - table[None]) ** 2).sum(axis=2), axis=1)
    assert (np.array(sorted(centres))[nearest] == out.cluster.to_numpy()).all()


def test_gmm_fit_laws(spark, small_dir):
    fit = digits.digit_gmm_fit(spark, small_dir, rounds=5).toPandas()
    assert fit.weight.sum() == pytest.approx(1.0)
    for c in fit.covariance:
        c = np.asarray(c).reshape(6, 6)
        assert np.allclose(c, c.T) and np.linalg.eigvalsh(c).min() > 0


def _db(x, lab):
    ks = sorted(set(lab))
    cents = np.stack([x[lab == k].mean(axis=0) for k in ks])
    s = np.array([np.linalg.norm(x[lab == k] - cents[i], axis=1).mean() for i, k in enumerate(ks)])
    out = []
    for i in range(len(ks)):
        out.append(max((s[i] + s[j]) / np.linalg.norm(cents[i] - cents[j]) for j in range(len(ks)) if j != i))
    return np.mean(out)


def test_db_relabel_invariant(spark):
    rng = np.random.default_rng(3)
    pts = np.vstack([rng.normal(0, 1, (20, 3)), rng.normal(8, 1, (20, 3))])
    lab = np.array([0] * 20 + [1] * 20)
    df = spark.createDataFrame([(p.tolist(), int(k)) for p, k in zip(pts, lab)], "x array<double>, label int")
    a = digits.davies_bouldin_of(df, "x", 3, "label")[1]
    b = digits.davies_bouldin_of(df.withColumn("label", F.lit(7) - F.col("label")), "x", 3, "label")[1]
    assert a == pytest.approx(b) == pytest.approx(_db(pts, lab))
    worked = spark.createDataFrame([([0.0], 0), ([2.0], 0), ([10.0], 1), ([12.0], 1)], "x array<double>, label int")
    assert digits.davies_bouldin_of(worked, "x", 1, "label")[1] == pytest.approx(0.2)


def test_gmm_sample_laws(spark, mid_dir):
    out = digits.digit_gmm_sample(spark, mid_dir, n=4000).toPandas()
    init = digits.digit_gmm_init(spark, mid_dir).where(F.col("component") == 0).first()
    x = np.stack(out.coords.map(np.asarray))
    mean, cov = np.asarray(init["mean"]), np.asarray(init["covariance"]).reshape(6, 6)
    se = np.sqrt(np.diag(cov) / len(x))
    assert (np.abs(x.mean(axis=0) - mean) < 4 * se).all()
    assert np.allclose(x.var(axis=0, ddof=1), np.diag(cov), rtol=0.1)
    fit = digits.digit_pca_fit(spark, mid_dir).orderBy("component").toPandas()
    comps, pmean = np.stack(fit.loadings.map(np.asarray)), np.asarray(fit["mean"][0])
    px = np.trunc(np.clip(x[:5] @ comps + pmean, 0, 255))
    for i in range(5):
        assert np.array_equal(np.stack(out.pixels[i]).ravel(), px[i])


def test_encoder_matches_direct_convolution(spark):
    from quarry.operators.encoder import encode, seeded_weights

    w = seeded_weights(5, side=6, channels=(1, 3, 4), hidden=5, dim=2)
    rng = np.random.default_rng(1)
    x = rng.integers(0, 256, size=(3, 36)).astype(np.float32)
    got = encode(x, w, 6)
    img = x.reshape(3, 1, 6, 6)
    img = (img - 33.0) / np.sqrt(6000.0 + 1e-5)

    def conv(a, k, b):
        pad = np.pad(a, ((0, 0), (0, 0), (1, 1), (1, 1)))
        out = np.zeros((a.shape[0], k.shape[0], 6, 6))
        for n in range(a.shape[0]):
            for o in range(k.shape[0]):
                for i in range(6):
                    for j in range(6):
                        out[n, o, i, j] = (pad[n, :, i:i + 3, j:j + 3] * k[o]).sum() + b[o]
        return out

    h = np.maximum(conv(np.maximum(conv(img, w["conv1.weight"], w["conv1.bias"]), 0),
                        w["conv2.weight"], w["conv2.bias"]), 0).reshape(3, -1)
    hidden = np.maximum(h @ w["dense1.weight"].T + w["dense1.bias"], 0)
    assert np.allclose(got, hidden @ w["dense2.weight"].T + w["dense2.bias"], rtol=1e-4, atol=1e-4)


def test_encoder_uses_the_given_weights(spark, small_dir):
    from quarry.operators.encoder import encode

    given = pd.read_parquet(f"{small_dir}/encoder_params.parquet").sort_values(["name", "unit"])
    shapes = {"conv1.weight": (32, 1, 3, 3), "conv2.weight": (128, 32, 3, 3), "dense1.weight": (256, -1), "dense2.weight": (2, 256)}
    w = {name: np.concatenate(list(rows)).astype(np.float64).reshape(shapes.get(name, -1))
         for name, rows in given.groupby("name")["values"]}
    images = digits.encoded_images(spark, small_dir).select("image_id", "image1D").toPandas().set_index("image_id")["image1D"]
    out = digits.digit_encoder_embed(spark, small_dir).toPandas().set_index("image_id")
    assert sorted(out.index) == sorted(images.index)
    some = sorted(images.index)[:5]
    expected = encode(np.array([np.asarray(images[i], dtype=float) for i in some]), w, 28)
    assert np.allclose(np.stack(out.loc[some, "embedding"]), expected, atol=1e-3)


def test_components_without_a_covariance_matrix(spark, mid_dir):
    from quarry.functions.blocks import RowBlocks
    from quarry.operators.reduction import pca_of_wide

    blocks = RowBlocks(digits.train_pixels(spark, mid_dir), {"x": digits.PIXELS})
    try:
        wide = pca_of_wide(blocks, "x", digits.PIXELS, 6)
    finally:
        blocks.release()
    whole = digits.fit_pca(spark, mid_dir)
    assert np.allclose(wide.eigenvalues, whole.eigenvalues, rtol=1e-6) and np.allclose(wide.mean, whole.mean)
    assert np.allclose(np.abs((wide.components * whole.components).sum(axis=1)), 1, atol=1e-5)


def test_vectors_are_mapped_in_small_pieces():
    """The memory of a task does not follow the size of its batches."""
    sizes = []

    def double(x):
        sizes.append(x.size)
        return {"y": 2 * x}

    batch = pd.DataFrame({"i": range(3000), "x": list(np.ones((3000, 784), np.int16))})
    run = reduction._vector_fn(double, "x", 784, {}, ["i"])
    out = pd.concat(run([batch, batch.iloc[:0]]))
    assert max(sizes) <= reduction.PIECE_VALUES and list(out["i"]) == list(range(3000)) and np.stack(out["y"]).sum() == 2 * 3000 * 784


def test_convolutions_hold_few_images_at_once():
    weights = encoder.seeded_weights(1, hidden=4)
    images = np.random.default_rng(2).integers(0, 256, (32, 784))
    tracemalloc.start()
    try:
        whole = encoder.encode(images, weights, 28)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 30 << 20
    assert np.allclose(whole[5:6], encoder.encode(images[5:6], weights, 28), rtol=1e-4)


def test_blocks_are_added_up_in_pieces(spark):
    blocks = RowBlocks(spark.range(30_000).selectExpr("double(id) as x").coalesce(1), {"x": 0})
    longest = spark.sparkContext.accumulator(0)

    def add_up(block):
        longest.add(int(len(block["x"]) > PIECE_ROWS))
        return np.array([block["x"].sum(), len(block["x"])])

    assert blocks.total(add_up, 2).tolist() == [30_000 * 29_999 / 2, 30_000] and longest.value == 0
    blocks.release()


def test_cluster_job_decodes_images_a_few_times_only(spark, small_dir, monkeypatch):
    read, decoded = spark.sparkContext.accumulator(0), digits.encoded_images

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    def images(*given):
        rows = decoded(*given)
        return rows.mapInArrow(counted, rows.schema)

    n = decoded(spark, small_dir).count()
    monkeypatch.setattr(digits, "encoded_images", images)
    assert digits.digit_cluster_job(spark, small_dir, rounds=2).count() == 2
    assert read.value <= 5 * n, read.value / n
