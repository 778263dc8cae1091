"""Constants shared by the warehouse, analytics and models."""

FIRST_YEAR = 1961
LAST_YEAR = 2023
DAYS_PER_YEAR = 365

# GDP per capita, urban population (% of total), total population, agricultural land (% of land area).
INDICATORS = ("pib_per_capita", "taux_urbanisation", "population", "surface_agricole")

# Food categories classified as animal products.
ANIMAL_CATEGORIES = ("Meat", "Dairy", "Eggs", "Fish & Seafood")

MEAT_TYPES = ("beef", "pork", "poultry", "sheep")
REGIONS = ("Africa", "Americas", "Asia", "Europe", "Oceania")

SEED = 42
