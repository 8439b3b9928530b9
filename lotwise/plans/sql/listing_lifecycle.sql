-- Per listing: first and last sighting, sightings, distinct days, first, last and lowest price.
WITH {{sightings}},
{{lifecycle}}
SELECT * FROM life
