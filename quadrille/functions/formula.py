"""Build large Spark SQL expressions from named steps.

Reusing a Column copies its expression tree, so a formula that reuses its intermediate values grows
exponentially. Named steps become a few successive projections instead, each of which Spark computes once.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter, defaultdict
from collections.abc import Collection, Mapping
from itertools import batched
from string import Template

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PLACEHOLDER_PATTERN = re.compile(r"\$(\w+)")
_CONSTANT_PATTERN = re.compile(r"(?<=\()-?[\d.]+(?:e[-+]\d+)?D(?=\))")

# Each character of SQL compiles to about two bytes of JVM bytecode. This limit leaves headroom for surrounding steps.
_MAX_CHARS_PER_METHOD = 2400
_MAX_EXPRESSION_LENGTH = 30_000


def double(value: float) -> str:
    """Format a number as a SQL literal that Spark parses as DOUBLE rather than DECIMAL."""
    return f"({float(value)!r}D)"


class Formula:
    """A sequence of named Spark SQL expressions (steps), where ``$name`` refers to an input or an earlier step."""

    def __init__(self, **steps: str):
        self.steps = steps

    def __add__(self, other: Formula) -> Formula:
        return Formula(**self.steps, **other.steps)

    def renamed(self, **renames: str) -> Formula:
        """Return a copy with the given inputs and steps renamed."""
        refs = {old: f"${new}" for old, new in renames.items()}
        return Formula(
            **{
                renames.get(s, s): Template(sql).safe_substitute(refs)
                for s, sql in self.steps.items()
            }
        )

    def generalised(self) -> tuple[Formula, list[float]]:
        """Return a copy that reads each `double` literal from a ``constants`` array, and the values for that array."""
        values: list[float] = []

        def extract_constant(match: re.Match) -> str:
            values.append(float(match[0].removesuffix("D")))
            return f"get($constants, {len(values) - 1})"

        return (
            Formula(
                **{
                    step: _CONSTANT_PATTERN.sub(extract_constant, sql)
                    for step, sql in self.steps.items()
                }
            ),
            values,
        )

    def apply(self, df: DataFrame, *bindings: Mapping[str, str]) -> DataFrame:
        """Add columns for each binding, which maps inputs to SQL expressions and output steps to column names."""
        layers, temp_cols = defaultdict(list), []
        for index, binding in enumerate(bindings):
            scope = {
                name: sql if name in self.steps else f"({sql})"
                for name, sql in binding.items()
            }
            for step, (depth, sql) in self._stages(binding).items():
                if step not in binding:
                    scope[step] = f"_{step}_{index}"
                    temp_cols.append(scope[step])
                layers[depth].append(
                    f"{Template(sql).substitute(scope)} AS {scope[step]}"
                )
        for depth in sorted(layers):
            is_last = depth == len(layers)
            df = df.selectExpr(
                f"* EXCEPT ({', '.join(temp_cols)})" if is_last and temp_cols else "*",
                *layers[depth],
            )
        return df

    def apply_fenced(self, df: DataFrame, *bindings: Mapping[str, str]) -> DataFrame:
        """Run `apply` in batches sized to fit one generated method, calling `add_codegen_barrier` after each."""
        for batch in batched(
            bindings,
            max(1, _MAX_CHARS_PER_METHOD // sum(map(len, self.steps.values()))),
        ):
            df = add_codegen_barrier(self.apply(df, *batch))
        return df

    def inline(self, result: str, **inputs: str) -> str:
        """Return a single SQL expression for ``result`` that binds reused steps to lambda variables.

        Spark evaluates it in interpreted mode, and analysis time doubles with each level of lambda nesting. To limit
        nesting, independent steps are bound together as the fields of one struct.
        """
        *bound_steps, (_, (_, sql)) = (
            (self + Formula(result=result))._stages(["result"]).items()
        )
        layers, scope = defaultdict(dict), {}
        for step, (depth, value) in bound_steps:
            layers[depth][step] = value
        for _, steps in sorted(layers.items(), reverse=True):
            (first_step, value), is_single = next(iter(steps.items())), len(steps) == 1
            fields = ", ".join(
                f"{step_sql} AS {step}" for step, step_sql in steps.items()
            )
            sql = f"transform(array({value if is_single else f'struct({fields})'}), _{first_step} -> {sql})[0]"
            scope |= {
                step: f"_{first_step}" if is_single else f"_{first_step}.{step}"
                for step in steps
            }
        return Template(sql).substitute(
            scope | {name: f"({input_sql})" for name, input_sql in inputs.items()}
        )

    def written_out(self, result: str, **inputs: str) -> str:
        """Return a single SQL expression for ``result`` with every step expanded in place, so it supports codegen.

        Falls back to `inline` if an expanded step is too long.
        """
        scope = {name: f"({input_sql})" for name, input_sql in inputs.items()}
        for step, sql in self.steps.items():
            scope[step] = f"({Template(sql).substitute(scope)})"
            if len(scope[step]) > _MAX_EXPRESSION_LENGTH:
                return self.inline(result, **inputs)
        return Template(result).substitute(scope)

    def _stages(self, outputs: Collection[str]) -> dict[str, tuple[int, str]]:
        """Return the dependency depth and SQL of each output or reused step. Single-use steps are expanded in place."""
        ref_counts: Counter[str] = Counter()
        for step, sql in reversed(self.steps.items()):
            if step in outputs or ref_counts[step]:
                ref_counts.update(_PLACEHOLDER_PATTERN.findall(sql))
        stages, used_once = {}, {}
        for step, sql in self.steps.items():
            sql = Template(sql).safe_substitute(used_once)
            if step in outputs or ref_counts[step] > 1:
                stages[step] = (
                    1
                    + max(
                        (
                            stages[n][0]
                            for n in _PLACEHOLDER_PATTERN.findall(sql)
                            if n in stages
                        ),
                        default=0,
                    ),
                    sql,
                )
            else:
                used_once[step] = f"({sql})"
        return stages


def add_codegen_barrier(df: DataFrame) -> DataFrame:
    """End the current whole-stage codegen stage without a shuffle. Rows and their order are unchanged.

    Spark would otherwise fuse all steps into one Java method, which the JVM does not JIT-compile above 8,000 bytes
    and then runs twenty times slower. Predicate pushdown would also duplicate a formula for every reference to
    its result. Observing a row count prevents both and still allows column pruning. Filters are not pushed past
    the barrier, so apply any that should reach the scan before it.
    """
    return df.observe(f"fence_{uuid.uuid4().hex}", F.expr("count(1) AS rows"))
