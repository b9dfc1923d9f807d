"""Process text columns with NumPy in slices of bounded size and add the results as columns."""

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from loadbay.functions.buffers import iter_batch_slices


def spare_name(purpose: str) -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"{purpose}_{uuid.uuid4().hex[:12]}"


def with_arrow_columns(
    df: DataFrame,
    input_columns: list[Column],
    compute: Callable[..., list[pa.Array]],
    output_fields: dict[str, pa.DataType],
    max_size: int = 1 << 20,
) -> DataFrame:
    """Add ``output_fields`` by applying ``compute`` to ``input_columns``, replacing columns with the same names.

    Each call receives one array per input column, sliced so that the first holds about ``max_size`` bytes or items.
    Results are streamed out of the worker without buffering.
    """
    output_type = pa.struct(output_fields)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in (batch.flatten() for batch in batches):
            for row_slice in iter_batch_slices(columns[0], max_size):
                # Slices are copied because Arrow's if_else misreads strings that do not start at offset zero.
                results = compute(
                    *(pa.concat_arrays([column[row_slice]]) for column in columns)
                )
                arrays = [
                    array.cast(dtype)
                    for array, dtype in zip(
                        results, output_fields.values(), strict=True
                    )
                ]
                yield pa.StructArray.from_arrays(arrays, fields=output_type)
        # Release memory so an idle worker does not hold its peak allocation while other stages run.
        pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so the optimizer does not duplicate it in every filter on an output field.
    compute_udf = F.arrow_udf(
        process_batches, from_arrow_type(output_type)
    ).asNondeterministic()
    inputs = F.struct(
        *(column.alias(f"source_{index}") for index, column in enumerate(input_columns))
    )
    result_column = spare_name("computed")
    output_columns = {name: F.col(result_column)[name] for name in output_fields}
    return (
        df.withColumn(result_column, compute_udf(inputs))
        .withColumns(output_columns)
        .drop(result_column)
    )
