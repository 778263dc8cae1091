"""Dashboard tables: countries, production, rankings and personal diets."""
