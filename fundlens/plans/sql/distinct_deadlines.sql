-- Distinct raw deadline texts.
SELECT DISTINCT deadline FROM campaigns
