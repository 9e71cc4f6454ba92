"""Molecular formulas: composition and molar mass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Standard atomic weights in g/mol.
WEIGHTS = {
    "H": 1.008, "He": 4.0026, "Li": 6.94, "Be": 9.0122, "B": 10.81, "C": 12.011, "N": 14.007, "O": 15.999, "F": 18.998, "Ne": 20.180,
    "Na": 22.990, "Mg": 24.305, "Al": 26.982, "Si": 28.085, "P": 30.974, "S": 32.06, "Cl": 35.45, "Ar": 39.95, "K": 39.098, "Ca": 40.078,
    "Sc": 44.956, "Ti": 47.867, "V": 50.942, "Cr": 51.996, "Mn": 54.938, "Fe": 55.845, "Co": 58.933, "Ni": 58.693, "Cu": 63.546, "Zn": 65.38,
    "Ga": 69.723, "Ge": 72.630, "As": 74.922, "Se": 78.971, "Br": 79.904, "Kr": 83.798, "Rb": 85.468, "Sr": 87.62, "Y": 88.906, "Zr": 91.224,
    "Nb": 92.906, "Mo": 95.95, "Ru": 101.07, "Rh": 102.91, "Pd": 106.42, "Ag": 107.87, "Cd": 112.41, "In": 114.82, "Sn": 118.71, "Sb": 121.76,
    "Te": 127.60, "I": 126.90, "Xe": 131.29, "Cs": 132.91, "Ba": 137.33, "La": 138.91, "Ce": 140.12, "Pr": 140.91, "Nd": 144.24, "Sm": 150.36,
    "Eu": 151.96, "Gd": 157.25, "Tb": 158.93, "Dy": 162.50, "Ho": 164.93, "Er": 167.26, "Tm": 168.93, "Yb": 173.05, "Lu": 174.97, "Hf": 178.49,
    "Ta": 180.95, "W": 183.84, "Re": 186.21, "Os": 190.23, "Ir": 192.22, "Pt": 195.08, "Au": 196.97, "Hg": 200.59, "Tl": 204.38, "Pb": 207.2,
    "Bi": 208.98, "Th": 232.04, "Pa": 231.04, "U": 238.03,
}
#: Elements without a standard atomic weight.
UNWEIGHED = ("Tc Pm Po At Rn Fr Ra Ac Np Pu Am Cm Bk Cf Es Fm Md No Lr Rf Db Sg Bh Hs Mt Ds Rg Cn Nh Fl Mc Lv Ts Og").split()

NUMBER = "0*[1-9][0-9]*"
ATOM = f"[A-Z][a-z]?(?:{NUMBER})?"
WHITE_SPACE = " \t\n\r\x0b\x0c"


def _number(digits: Column) -> Column:
    """A whole number, 1 if there are no digits; null beyond 64 bits."""
    return F.when(digits == "", F.lit(1)).otherwise(digits.try_cast("bigint"))


def listed_atoms(part: Column) -> Column:
    """``[(symbol, atoms)]`` as one part of a formula lists them; null if it is no such part."""
    digits, atoms = F.regexp_extract(part, "^([0-9]*)", 1), F.regexp_extract_all(part, F.lit(ATOM), F.lit(0))
    correct = (F.size(atoms) > 0) & (F.regexp_replace(part, ATOM, "") == digits) & ((digits == "") | digits.rlike("[1-9]"))
    return F.when(correct, F.transform(atoms, lambda atom: F.struct(
        F.regexp_extract(atom, "^([A-Za-z]+)", 1).alias("symbol"),
        F.try_multiply(_number(digits), _number(F.regexp_extract(atom, "([0-9]*)$", 1))).alias("atoms"))))


def added_up(atoms: Column) -> Column:
    """One entry for each symbol: carbon and then hydrogen first if there is carbon, else by symbol."""
    symbols = F.array_sort(F.array_distinct(F.transform(atoms, lambda atom: atom.symbol)))
    carbon = F.array_intersect(F.array(F.lit("C"), F.lit("H")), symbols)
    ordered = F.when(F.array_contains(symbols, "C"), F.concat(carbon, F.array_except(symbols, carbon))).otherwise(symbols)
    return F.transform(ordered, lambda symbol: F.struct(symbol.alias("symbol"), F.aggregate(
        F.filter(atoms, lambda atom: atom.symbol == symbol), F.lit(0).cast("bigint"), lambda total, atom: F.try_add(total, atom.atoms)).alias("atoms")))


def molar_masses(compounds: DataFrame) -> DataFrame:
    """``compound_id, composition, molar_mass`` in g/mol.

    A formula has parts joined by ``.``, each with an optional multiplier.  Both results are null if the text is no
    formula or names something that is no element; only the mass is null if an element has no standard weight.
    """
    weights = F.create_map(*[F.lit(x) for item in WEIGHTS.items() for x in item])
    elements = F.array(*map(F.lit, [*WEIGHTS, *UNWEIGHED]))
    parts = F.split(F.btrim("compound_structure", F.lit(WHITE_SPACE)), r"\.", -1)
    counts = F.col("_counts")
    known = F.forall(counts, lambda one: F.array_contains(elements, one.symbol) & one.atoms.isNotNull())
    written = F.array_join(F.transform(counts, lambda one: F.concat(one.symbol, F.when(one.atoms > 1, one.atoms.cast("string")).otherwise(""))), "")
    mass = F.aggregate(counts, F.lit(0.0), lambda total, one: total + one.atoms * F.try_element_at(weights, one.symbol))
    # Flattening gives null if a part is null.
    return (compounds.select("compound_id", F.flatten(F.transform(parts, listed_atoms)).alias("_atoms"))
            .select("compound_id", added_up(F.col("_atoms")).alias("_counts"))
            .select("compound_id", F.when(known, written).alias("composition"), F.when(known, mass).alias("molar_mass")))
