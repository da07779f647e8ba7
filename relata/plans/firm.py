"""A computer firm's catalogue: products and their PC, laptop and printer rows.

``products`` maps each model to a maker and a type; ``pcs``, ``laptops`` and
``printers`` hold detail rows, several codes per model.  Types are compared as
the legacy database compares text: ignoring case and trailing spaces.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relata.functions.text import text_key
from relata.session import job_dir, shared_dir
from relata.sources.tables import read_back, read_table, write_table

def _type_key():
    # Product type as the legacy database compares it: case and trailing spaces ignored.
    return text_key("type")


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


# --- makers ---------------------------------------------------------------------

def makers_with_without(products: DataFrame, has: str = "pc", lacks: str = "laptop") -> DataFrame:
    """Makers with a product of type ``has`` and none of type ``lacks``.

    A NULL type makes the legacy query's ``NOT (... = ANY ...)`` test unknown, which
    rejects the maker, so a NULL type counts as a disqualifying row.  One
    aggregation per maker answers both questions.
    """
    flags = (products.where(F.col("maker").isNotNull())
             .groupBy("maker")
             .agg(F.bool_or(_type_key() == has).alias("has"),
                  F.bool_or((_type_key() == lacks) | F.col("type").isNull()).alias("lacks")))
    return flags.where(F.col("has") & ~F.col("lacks")).select("maker")


def pc_not_laptop_makers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Makers that list PCs but no laptops."""
    return makers_with_without(read_table(spark, data_dir, "products"))


PC_NOT_LAPTOP_MAKERS_SQL = """
SELECT DISTINCT p.maker FROM products p
WHERE p.maker IS NOT NULL AND lower(rtrim(p.type, ' ')) = 'pc'
  AND NOT EXISTS (SELECT 1 FROM products q WHERE q.maker = p.maker
                  AND (lower(rtrim(q.type, ' ')) = 'laptop' OR q.type IS NULL))
"""


def printer_makers(products: DataFrame, printers: DataFrame) -> DataFrame:
    """Distinct makers of products whose model has a printer row."""
    return (products.join(printers.select("model"), "model", "left_semi")
            .select("maker").distinct())


def makers_of_minimum(products: DataFrame, pcs: DataFrame, printers: DataFrame) -> DataFrame:
    """Printer makers that also make a PC with the least RAM of all PCs.

    The least RAM is a scalar subquery evaluated once; the maker sets are
    semi-joins on model, never a product of two tables.
    """
    least = pcs.select(F.min("ram")).scalar()
    smallest_models = pcs.where(F.col("ram") == least).select("model")
    pc_makers = products.join(smallest_models, "model", "left_semi").select("maker")
    members = printer_makers(products, printers).where(F.col("maker").isNotNull())
    return pc_makers.where(F.col("maker").isNotNull()).distinct().join(members, "maker", "left_semi")


def printer_makers_min_ram_pc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Printer makers that also make a PC with the smallest RAM of all PCs."""
    return makers_of_minimum(*_tables(spark, data_dir, "products", "pcs", "printers"))


PRINTER_MAKERS_MIN_RAM_PC_SQL = """
SELECT DISTINCT p.maker FROM products p JOIN pcs c ON p.model = c.model
WHERE c.ram = (SELECT min(ram) FROM pcs)
  AND p.maker IN (SELECT q.maker FROM products q JOIN printers r ON q.model = r.model
                  WHERE q.maker IS NOT NULL)
"""


def stage_printer_makers(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Store the printer makers as a table and return the rows read back."""
    products, printers = _tables(spark, data_dir, "products", "printers")
    path = out_path or job_dir(spark, "stage_printer_makers")
    write_table(printer_makers(products, printers), path)
    return read_back(spark, path)


STAGE_PRINTER_MAKERS_SQL = """
SELECT DISTINCT p.maker FROM products p WHERE p.model IN (SELECT model FROM printers)
"""


def min_measure_at_least(products: DataFrame, pcs: DataFrame, measure: str = "speed",
                         floor: int = 500) -> DataFrame:
    """Makers whose least ``measure`` over their PCs is at least ``floor``."""
    joined = pcs.select("model", measure).join(products.select("model", "maker"), "model")
    return (joined.groupBy("maker").agg(F.min(measure).alias("min_" + measure))
            .where(F.col("min_" + measure) >= floor))


def makers_min_speed_at_least(spark: SparkSession, data_dir: str) -> DataFrame:
    """Makers whose slowest PC runs at 500 MHz or more."""
    return min_measure_at_least(*_tables(spark, data_dir, "products", "pcs")).select(
        "maker", F.col("min_speed").cast("int").alias("min_speed"))


MAKERS_MIN_SPEED_AT_LEAST_SQL = """
SELECT p.maker, CAST(min(c.speed) AS INTEGER) AS min_speed
FROM pcs c JOIN products p ON c.model = p.model
GROUP BY p.maker HAVING min(c.speed) >= 500
"""


def product_mix(products: DataFrame) -> DataFrame:
    """Per maker, the number of models of each type (NULL makers form one row)."""
    return products.groupBy("maker").agg(
        F.count_if(_type_key() == "pc").alias("pc_models"),
        F.count_if(_type_key() == "laptop").alias("laptop_models"),
        F.count_if(_type_key() == "printer").alias("printer_models"),
        F.count_if(F.coalesce(~_type_key().isin("pc", "laptop", "printer"), F.lit(True))).alias("other_models"))


def maker_product_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each maker's models of each product type."""
    return product_mix(read_table(spark, data_dir, "products"))


MAKER_PRODUCT_MIX_SQL = """
WITH p AS (SELECT maker, lower(rtrim(type, ' ')) AS t FROM products)
SELECT maker,
       count(*) FILTER (WHERE t = 'pc') AS pc_models,
       count(*) FILTER (WHERE t = 'laptop') AS laptop_models,
       count(*) FILTER (WHERE t = 'printer') AS printer_models,
       count(*) FILTER (WHERE t IS NULL OR t NOT IN ('pc', 'laptop', 'printer')) AS other_models
FROM p GROUP BY maker
"""


def makers_listed(products: DataFrame, details: list[DataFrame]) -> DataFrame:
    """Makers with a product whose model appears in any detail table.

    The union of the three maker sets equals the makers of products whose
    model is in the union of the detail models: one semi-join, one distinct.
    """
    models = details[0].select("model")
    for d in details[1:]:
        models = models.unionByName(d.select("model"))
    return products.join(models, "model", "left_semi").select("maker").distinct()


def makers_of_listed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every maker with a PC, laptop or printer row."""
    products, pcs, laptops, printers = _tables(spark, data_dir, "products", "pcs", "laptops", "printers")
    return makers_listed(products, [pcs, laptops, printers])


MAKERS_OF_LISTED_PRODUCTS_SQL = """
SELECT maker FROM products WHERE model IN (SELECT model FROM pcs)
UNION SELECT maker FROM products WHERE model IN (SELECT model FROM laptops)
UNION SELECT maker FROM products WHERE model IN (SELECT model FROM printers)
"""


def missing_models(products: DataFrame, details: dict[str, DataFrame]) -> DataFrame:
    """Detail rows whose model is absent from the product list."""
    known = products.select("model")
    out = None
    for source, df in details.items():
        part = (df.join(known, "model", "left_anti")
                .select(F.lit(source).alias("source"), "code", "model"))
        out = part if out is None else out.unionByName(part)
    return out


def audit_product_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """PC, laptop and printer rows naming a model missing from products."""
    products, pcs, laptops, printers = _tables(spark, data_dir, "products", "pcs", "laptops", "printers")
    return missing_models(products, {"pcs": pcs, "laptops": laptops, "printers": printers})


AUDIT_PRODUCT_MODELS_SQL = """
SELECT 'pcs' AS source, code, model FROM pcs WHERE model NOT IN (SELECT model FROM products)
UNION ALL SELECT 'laptops', code, model FROM laptops WHERE model NOT IN (SELECT model FROM products)
UNION ALL SELECT 'printers', code, model FROM printers WHERE model NOT IN (SELECT model FROM products)
"""


# --- prices -----------------------------------------------------------------------

def above_minimum(pcs: DataFrame, laptops: DataFrame, narrow: str | None = "round") -> DataFrame:
    """PC rows priced above the cheapest laptop, all repeats kept.

    ``narrow='round'`` first makes that price a whole number, halves away
    from zero, as the legacy query does by storing it in an integer; ``None``
    compares with the exact price; ``'truncate'`` cuts the fraction.
    """
    least = F.min("price")
    if narrow == "round":
        least = F.round(least, 0)
    elif narrow == "truncate":
        least = F.floor(least)
    threshold = laptops.select(least).scalar()
    return pcs.where(F.col("price") > threshold).select("model", "price")


def pcs_above_laptop_minimum(spark: SparkSession, data_dir: str) -> DataFrame:
    """PCs priced above the cheapest laptop's price rounded to a whole number."""
    return above_minimum(*_tables(spark, data_dir, "pcs", "laptops"), narrow="round")


PCS_ABOVE_LAPTOP_MINIMUM_SQL = """
SELECT model, price FROM pcs WHERE price > (SELECT round(min(price), 0) FROM laptops)
"""


def pcs_above_laptop_minimum_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """PCs priced above the exact minimum laptop price."""
    return above_minimum(*_tables(spark, data_dir, "pcs", "laptops"), narrow=None)


PCS_ABOVE_LAPTOP_MINIMUM_EXACT_SQL = """
SELECT model, price FROM pcs WHERE price > (SELECT min(price) FROM laptops)
"""


def _mean_price():
    # The exact decimal sum divided by the count, as a double; NULL if no price.
    n = F.count("price")
    return F.when(n > 0, F.sum("price").cast("double") / n.cast("double"))


def labelled_averages(tables: dict[str, DataFrame], by: list[str] | None = None) -> DataFrame:
    """Average price of each table (or of each ``by`` group), labelled by table."""
    out = None
    for label, df in tables.items():
        keys = by or []
        agg = df.groupBy(*keys).agg(_mean_price().alias("avg_price"))
        part = agg.select(F.lit(label).alias("type"), *keys, "avg_price")
        out = part if out is None else out.unionByName(part)
    return out


def labelled_average_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average price of the PC, laptop and printer tables, one row each."""
    pcs, laptops, printers = _tables(spark, data_dir, "pcs", "laptops", "printers")
    return labelled_averages({"PC": pcs, "Laptop": laptops, "Printer": printers})


LABELLED_AVERAGE_PRICES_SQL = """
SELECT 'PC' AS type, CAST(sum(price) AS DOUBLE) / count(price) AS avg_price FROM pcs
UNION ALL SELECT 'Laptop', CAST(sum(price) AS DOUBLE) / count(price) FROM laptops
UNION ALL SELECT 'Printer', CAST(sum(price) AS DOUBLE) / count(price) FROM printers
"""


def average_price_per_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average price of every model in each product table."""
    pcs, laptops, printers = _tables(spark, data_dir, "pcs", "laptops", "printers")
    return labelled_averages({"PC": pcs, "Laptop": laptops, "Printer": printers}, by=["model"])


AVERAGE_PRICE_PER_MODEL_SQL = """
SELECT 'PC' AS type, model, CAST(sum(price) AS DOUBLE) / count(price) AS avg_price FROM pcs GROUP BY model
UNION ALL SELECT 'Laptop', model, CAST(sum(price) AS DOUBLE) / count(price) FROM laptops GROUP BY model
UNION ALL SELECT 'Printer', model, CAST(sum(price) AS DOUBLE) / count(price) FROM printers GROUP BY model
"""


# --- pairs --------------------------------------------------------------------------

def matching_pairs(laptops: DataFrame, match: tuple[str, str] = ("hd", "ram")) -> DataFrame:
    """Distinct (larger model, smaller model, hd, ram) of rows that match.

    Two rows match when their codes differ and both match columns are equal
    and non-NULL.  Rows are first reduced to one per (match key, model) with
    a row count, so the self-join pairs distinct models instead of rows;
    a model with two codes in a group gives its self-pair.  Models are read
    as integers only for rows that have a partner, and a model that is not
    an integer fails the job, as the legacy query's cast does.
    """
    a, b = match
    keyed = laptops.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    per_model = keyed.groupBy(a, b, "model").agg(F.count(F.lit(1)).alias("n"))
    sizes = per_model.groupBy(a, b).agg(F.sum("n").alias("group_rows")).where(F.col("group_rows") >= 2)
    partnered = per_model.join(sizes.select(a, b), [a, b], "left_semi")
    parsed = partnered.withColumn("m", F.trim(F.col("model")).try_cast("int"))
    models = parsed.groupBy(a, b, "m").agg(F.sum("n").alias("n"), F.min("model").alias("model"))
    left, right = models.alias("l"), models.alias("r")
    cross_model = left.join(right, (F.col(f"l.{a}") == F.col(f"r.{a}"))
                            & (F.col(f"l.{b}") == F.col(f"r.{b}"))
                            & (F.col("l.m") > F.col("r.m")))
    pairs = cross_model.select(F.col("l.m").alias("model_one"), F.col("r.m").alias("model_two"),
                               F.col(f"l.{a}").alias(a), F.col(f"l.{b}").alias(b))
    selves = models.where(F.col("n") >= 2).select(
        F.col("m").alias("model_one"), F.col("m").alias("model_two"), a, b)
    # The error is raised by a filter, so it also stops a bare count, and on the
    # grouped model name, so the filter stays above the partner test.
    failure = F.raise_error(F.concat(F.lit("laptop model is not an integer: "), F.col("model")))
    failures = models.where(F.col("m").isNull()).where(failure.cast("string").isNotNull()).select(
        F.col("m").alias("model_one"), F.col("m").alias("model_two"), a, b)
    return pairs.unionByName(selves.where(F.col("model_one").isNotNull())).unionByName(failures)


def laptop_matching_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of laptop models with equal disk and RAM, larger model first."""
    return matching_pairs(read_table(spark, data_dir, "laptops")).select(
        "model_one", "model_two", "hd", "ram")


LAPTOP_MATCHING_PAIRS_SQL = """
SELECT DISTINCT
  CAST(greatest(CAST(trim(a.model) AS INTEGER), CAST(trim(b.model) AS INTEGER)) AS INTEGER) AS model_one,
  CAST(least(CAST(trim(a.model) AS INTEGER), CAST(trim(b.model) AS INTEGER)) AS INTEGER) AS model_two,
  a.hd, a.ram
FROM laptops a JOIN laptops b ON a.code != b.code AND a.ram = b.ram AND a.hd = b.hd
"""


# --- model ---------------------------------------------------------------------------

PRICE_TERMS = ["speed", "ram", "hd", "screen"]


def price_model(laptops: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Ordinary least squares of price on the features, with an intercept.

    Spark ML's normal-equation solver aggregates the Gram matrix across the
    cluster in one pass and solves the small system on the driver; with no
    regularisation and no standardisation the coefficients are the plain
    least-squares ones, in the columns' own units.
    """
    features = features or PRICE_TERMS
    rows = laptops.select(F.col("price").cast("double").alias("label"),
                          *[F.col(c).cast("double").alias(c) for c in features]).dropna()
    assembled = VectorAssembler(inputCols=features, outputCol="features").transform(rows)
    fit = LinearRegression(solver="normal", regParam=0.0, elasticNetParam=0.0,
                           standardization=False, fitIntercept=True).fit(assembled)
    terms = [("intercept", float(fit.intercept))] + [
        (name, float(v)) for name, v in zip(features, fit.coefficients.toArray())]
    return laptops.sparkSession.createDataFrame(terms, "term string, coefficient double")


def laptop_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear model of laptop price on speed, RAM, disk and screen size."""
    return price_model(read_table(spark, data_dir, "laptops"))


def price_summary(products: DataFrame, details: dict[str, DataFrame]) -> DataFrame:
    """Per maker and product table: rows, distinct models and price range.

    Detail rows join the product list on model; the three tables are unioned
    first so one join and one aggregation serve all of them.  NULL makers
    form one group; the average is the exact sum over the count, as a double.
    """
    rows = None
    for label, df in details.items():
        part = df.select(F.lit(label).alias("type"), "model", "price")
        rows = part if rows is None else rows.unionByName(part)
    joined = rows.join(products.select("model", "maker"), "model")
    return joined.groupBy("maker", "type").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("model").alias("models"),
        F.min("price").alias("min_price"), _mean_price().alias("avg_price"), F.max("price").alias("max_price"))


def maker_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each maker's PC, laptop and printer rows, models and price range."""
    products, pcs, laptops, printers = _tables(spark, data_dir, "products", "pcs", "laptops", "printers")
    return price_summary(products, {"PC": pcs, "Laptop": laptops, "Printer": printers})


MAKER_PRICE_SUMMARY_SQL = """
WITH d AS (SELECT 'PC' AS type, model, price FROM pcs
           UNION ALL SELECT 'Laptop', model, price FROM laptops
           UNION ALL SELECT 'Printer', model, price FROM printers)
SELECT p.maker, d.type, count(*) AS rows, count(DISTINCT d.model) AS models, min(d.price) AS min_price,
       CAST(sum(d.price) AS DOUBLE) / count(d.price) AS avg_price, max(d.price) AS max_price
FROM d JOIN products p ON p.model = d.model GROUP BY p.maker, d.type
"""


def _blocks(rank: str, levels: int, ahead: bool) -> Column:
    """Blocks of 1, 2, 4, ... ranks: those that hold ``rank``, or those that together cover it and all above (``ahead``)."""
    def block(level: int, number: Column) -> Column:
        return F.struct(F.lit(level).alias("level"), number.alias("number"))
    at = [F.shiftright(rank, level) for level in range(levels)]
    if not ahead:
        return F.array(*[block(level, number) for level, number in enumerate(at)])
    return F.filter(F.array(block(0, F.col(rank)), *[
        F.when(number % 2 == 0, block(level, number + 1)) for level, number in enumerate(at)]), lambda b: b.isNotNull())


def unbeaten(offers: DataFrame) -> DataFrame:
    """Offers that none of their ``kind`` beats on ``speed``, ``ram``, ``hd`` and ``price`` together.

    An offer beats another if it is as good in all four and better in one.
    Rows with an unknown value are left out.  Offers are reduced to the
    lowest price per equipment.  Speeds and memory sizes are ranked, and each
    equipment looks up the blocks of ranks that cover all at least as good;
    within a block one running minimum over the disk sizes gives the lowest
    price.  No offer is compared with each other one.
    """
    known = offers.dropna(subset=["speed", "ram", "hd", "price"]).where("not isnan(hd)")
    # Of equal prices the better equipment comes first, so only an unbeaten offer finds itself.
    own = F.struct("price", (-F.col("speed").cast("long")).alias("speed"), (-F.col("ram").cast("long")).alias("ram"),
                   (-F.col("hd")).alias("hd"))
    ranked = known.groupBy("kind", "speed", "ram", "hd").agg(F.min("price").alias("price")).withColumn("own", own)
    for c in ("speed", "ram"):  # one task ranks the distinct sizes, which catalogues have few of
        values = ranked.select(c).distinct()
        ranked = ranked.join(values.select(c, F.dense_rank().over(Window.orderBy(c)).alias(f"{c}_rank")), c)
    shared_dir(ranked.sparkSession)
    ranked = ranked.checkpoint()
    top = ranked.agg(F.max("speed_rank"), F.max("ram_rank")).first()
    levels = [(n or 0).bit_length() for n in top]

    def spread(ahead: bool) -> DataFrame:
        return ranked.select("kind", "hd", "own", F.explode(_blocks("speed_rank", levels[0], ahead)).alias("speeds"),
                             _blocks("ram_rank", levels[1], ahead).alias("rams")) \
            .select("kind", "hd", "own", "speeds", F.explode("rams").alias("rams"))
    place = ["kind", "speeds", "rams", "hd"]
    asked = spread(True)
    lowest = spread(False).select(*place, "own").unionByName(
        asked.select(*place, F.when(F.lit(False), F.col("own")).alias("own"))).groupBy(*place).agg(F.min("own").alias("best"))
    better = Window.partitionBy("kind", "speeds", "rams").orderBy(F.desc("hd"))
    found = asked.join(lowest.withColumn("best", F.min("best").over(better)), place) \
        .groupBy("kind", "own").agg(F.min("best").alias("best")).where(F.col("own") == F.col("best")) \
        .select("kind", *[(-F.col(f"own.{c}")).alias(c) for c in ("speed", "ram", "hd")], "own.price")
    return known.join(found, ["kind", "speed", "ram", "hd", "price"], "left_semi")


def unbeaten_computer_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """PCs and laptops worth buying: no other of their kind is as good in everything and better in something."""
    columns = ["code", "model", "speed", "ram", "hd", "price"]
    offers = [read_table(spark, data_dir, t).select(F.lit(kind).alias("kind"), *columns)
              for t, kind in (("pcs", "PC"), ("laptops", "Laptop"))]
    return unbeaten(offers[0].unionByName(offers[1])).select("kind", "code", "model", "price")


UNBEATEN_COMPUTER_OFFERS_SQL = """
WITH o AS (SELECT 'PC' AS kind, code, model, speed, ram, hd, price FROM pcs
           UNION ALL SELECT 'Laptop', code, model, speed, ram, hd, price FROM laptops),
k AS (SELECT * FROM o WHERE speed IS NOT NULL AND ram IS NOT NULL AND hd IS NOT NULL AND NOT isnan(hd) AND price IS NOT NULL)
SELECT kind, code, model, price FROM k WHERE NOT EXISTS (
  SELECT 1 FROM k b WHERE b.kind = k.kind AND b.speed >= k.speed AND b.ram >= k.ram AND b.hd >= k.hd AND b.price <= k.price
    AND (b.speed > k.speed OR b.ram > k.ram OR b.hd > k.hd OR b.price < k.price))
"""
