-- The number and name of each month.
SELECT unnest(range(1, 13)) AS month_no, unnest([
    'enero', 'febrero', 'marzo', 'abril', 'mayo', 'junio',
    'julio', 'agosto', 'septiembre', 'octubre', 'noviembre', 'diciembre']) AS month_name
