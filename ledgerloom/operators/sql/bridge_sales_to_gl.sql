-- bridge_sales_to_gl as published (marts without their build timestamp).
SELECT * FROM bridge_sales_to_gl
