"""Names and defaults shared by every job in the package.

The values that define the land-use model's export format are stated here once, in
plain text, so that every operator decodes labels and names columns the same way.
"""

from __future__ import annotations

# Model years kept by default: 2010 to 2100 in steps of five (19 years).
DEFAULT_YEARS: tuple[int, ...] = tuple(range(2010, 2105, 5))

# Land-allocation labels are joined with this delimiter, e.g. "Root_Tuber_NelsonR_RFD_lo".
LABEL_DELIMITER = "_"
# When the second token is one of these, the first two tokens together name the class.
COMPOUND_CLASS_TOKENS: tuple[str, ...] = ("Tuber", "grass", "tree")
# Whole tokens that mark irrigated and rainfed land; irrigated wins when both appear.
IRRIGATED_TOKEN = "IRR"
RAINFED_TOKEN = "RFD"

# Columns of the long allocation export.
ALLOC_UNITS = "units"
ALLOC_SCENARIO = "scenario"
ALLOC_REGION = "region"
ALLOC_LABEL = "land_allocation"
ALLOC_YEAR = "year"
ALLOC_VALUE = "value"

# Column names of the land-use model's own query export, mapped to the names used here
# (pass as ``rename`` to ``sources.tables.read_allocation``).
MODEL_EXPORT_NAMES = {"Units": "units", "land-allocation": "land_allocation", "Year": "year"}

# Lookup files: region name -> region id and basin abbreviation -> basin id.
REGION_NAME = "gcam_region_name"
REGION_ID_FIELD = "gcam_region_id"
BASIN_NAME = "glu_name"
BASIN_ID_FIELD = "basin_id"
LINE_NO = "line_no"

# Columns of the wide matrix read by the downscaling model.
REGION_ID = "region_id"
METRIC_ID = "metric_id"
LANDCLASS = "landclass"
YEAR_PREFIX = "y"

# Observed land cover: the ten cover classes of a grid cell.
OBSERVED_CLASSES: tuple[str, ...] = (
    "water", "forest_evergreen", "forest_deciduous", "shrub", "grass",
    "crop", "urban", "snow", "sparse", "wetland",
)
AEZ_ID = "aez_id"


def year_column(year: int | str, prefix: str = YEAR_PREFIX) -> str:
    """Name of the wide-matrix column that holds ``year``."""
    return f"{prefix}{int(year)}"
