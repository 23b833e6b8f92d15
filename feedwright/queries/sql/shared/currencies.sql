-- Each currency, and how the name of its price list ends.
SELECT * FROM (VALUES ('COP', ''), ('USD', ' USD'), ('EUR', ' EUR')) AS c(currency, suffix)
