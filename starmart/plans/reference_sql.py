"""Reference SQL (DuckDB dialect) stating what each query returns.

The SQL reads the source tables under their own names and derives the whole
mart as common table expressions, independently of the Spark code; tests
run both and compare. Ordering ties follow the Spark side: nulls sort first.
Each constant is one complete statement named after what it computes.
"""

from __future__ import annotations

from itertools import combinations

# Text rules, as SQL fragments over a column expression.
_LEADING_INT = r"'^\s*([+-]?[0-9]+)'"
_LEADING_DECIMAL = r"'^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))'"


def _int(expr: str, type_: str = "BIGINT") -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({expr}, {_LEADING_INT}, 1), '') AS {type_})"


def _dec(expr: str, scale: int = 2) -> str:
    exact = f"TRY_CAST(NULLIF(regexp_extract({expr}, {_LEADING_DECIMAL}, 1), '') AS DECIMAL(38,10))"
    return f"CAST(ROUND({exact}, {scale}) AS DECIMAL(18,{scale}))"


def _money(expr: str) -> str:
    return f"CAST(ROUND(CAST({expr} AS DECIMAL(38,10)), 2) AS DECIMAL(18,2))"


def _iso(expr: str) -> str:
    return f"CASE WHEN regexp_matches({expr}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN TRY_CAST({expr} AS DATE) END"


def _sale_date(expr: str) -> str:
    us = r"'^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$'"
    parts = (
        f"regexp_extract({expr}, {us}, 3) || '-' || lpad(regexp_extract({expr}, {us}, 1), 2, '0') || '-' || "
        f"lpad(regexp_extract({expr}, {us}, 2), 2, '0')"
    )
    return f"COALESCE({_iso(expr)}, CASE WHEN regexp_matches({expr}, {us}) THEN TRY_CAST({parts} AS DATE) END)"


def _local(e: str) -> str:
    return f"CASE WHEN strpos({e}, '@') > 0 THEN substr({e}, 1, strpos({e}, '@') - 1) ELSE {e} END"


def _host(e: str) -> str:
    return f"CASE WHEN strpos({e}, '@') > 0 THEN substr({e}, strpos({e}, '@') + 1) ELSE '' END"


def _tag(e: str, suffix: str) -> str:
    return f"({_local(e)} || '+' || CAST({suffix} AS VARCHAR) || '@' || {_host(e)})"


def _mask(e: str) -> str:
    return f"(substr({_local(e)}, 1, 3) || '***@' || {_host(e)})"


# The derived tables, in dependency order: name -> body.
_CTES: dict[str, str] = {
    "till": f"""
        SELECT sale_id, product_name, product_qty, product_unit_price, sale_date AS sale_date_text,
               customer_name, customer_email, product_sku, customer_nif,
               TRY_CAST(sale_id AS BIGINT) AS sale_no,
               {_int('product_qty', 'INTEGER')} AS quantity,
               {_dec('product_unit_price')} AS unit_price,
               {_sale_date('sale_date')} AS sdate,
               {_int('customer_nif')} AS nif
        FROM receipt_export""",
    "docs": f"""
        SELECT _id, customer, items, total, date, document_type, {_iso('date')} AS ddate
        FROM order_docs""",
    "doc_items": """
        SELECT _id AS doc_id, pos, it.product.sku AS sku, it.product.name AS name, it.product.price AS price,
               it.product.material AS material, it.qty AS qty
        FROM (SELECT _id, unnest(items) AS it, CAST(generate_subscripts(items, 1) AS INTEGER) AS pos FROM order_docs)""",
    "days": """
        SELECT CAST(created_at AS DATE) AS d FROM shop_orders
        UNION SELECT ddate FROM docs
        UNION SELECT sdate FROM till""",
    "d_dates": """
        SELECT CAST(row_number() OVER (ORDER BY d) AS INTEGER) AS id, d AS date,
               CAST(year(d) AS SMALLINT) AS year, CAST(month(d) AS SMALLINT) AS month,
               CAST(day(d) AS SMALLINT) AS day
        FROM days""",
    "d_stores": """
        SELECT CAST(id AS SMALLINT) AS id, name, location
        FROM (VALUES (1, 'Doce Norte', 'Viseu'), (2, 'Aroma da Sé', 'Lisboa'), (3, 'Pastel & Tradição', 'Coimbra'))
             AS t(id, name, location)""",
    "d_document_types": """
        SELECT CAST(id AS SMALLINT) AS id, name
        FROM (VALUES (1, 'Fatura'), (2, 'Recibo'), (3, 'Fatura Simplificada')) AS t(id, name)""",
    "cust_cand": """
        SELECT CAST(1 AS SMALLINT) AS store_id, CAST(nif AS VARCHAR) AS source_ref, nif,
               first_name || ' ' || last_name AS name, email, phone, registered_at,
               nif AS ord_num, CAST(NULL AS VARCHAR) AS ord_txt
        FROM shop_customers
        UNION ALL
        SELECT 2, _id, customer.nif, customer.name, customer.email, NULL, NULL, NULL, _id FROM order_docs
        UNION ALL
        SELECT 3, sale_id, nif, customer_name, customer_email, NULL, NULL, sale_no, NULL FROM till""",
    "cust_win": """
        SELECT * FROM cust_cand
        QUALIFY row_number() OVER (PARTITION BY nif ORDER BY store_id, ord_num NULLS FIRST, ord_txt NULLS FIRST) = 1""",
    "cust_email": """
        SELECT *, row_number() OVER (PARTITION BY email ORDER BY store_id, ord_num NULLS FIRST, ord_txt NULLS FIRST)
                  AS email_rank
        FROM cust_win""",
    "d_customers": f"""
        SELECT CAST(row_number() OVER (ORDER BY store_id, nif) AS INTEGER) AS id, nif, name,
               CASE WHEN email IS NOT NULL AND email_rank > 1 THEN {_tag('email', 'nif')} ELSE email END AS email,
               phone,
               CASE WHEN store_id = 1 THEN registered_at ELSE TIMESTAMP '2026-01-01 00:00:00' END AS registered_at,
               store_id, email AS original_email, email_rank
        FROM cust_email""",
    "first_seen": """
        SELECT customer.nif AS nif, customer.address AS address, customer.city AS city,
               customer.postal_code AS postal_code, min(ddate) AS first_seen
        FROM docs GROUP BY ALL""",
    "new_addr": """
        SELECT * FROM first_seen f
        WHERE NOT EXISTS (
            SELECT 1 FROM shop_addresses a
            WHERE a.customerNif IS NOT DISTINCT FROM f.nif AND a.address IS NOT DISTINCT FROM f.address
              AND a.city IS NOT DISTINCT FROM f.city AND a.postal_code IS NOT DISTINCT FROM f.postal_code)""",
    "addr_rows": """
        SELECT customerNif AS nif, address, city, postal_code, created_at, 1 AS src, id AS rid FROM shop_addresses
        UNION ALL
        SELECT nif, address, city, postal_code, CAST(first_seen AS TIMESTAMP), 2, NULL FROM new_addr""",
    "d_customer_addresses": """
        SELECT CAST(row_number() OVER (ORDER BY c.id, r.created_at NULLS FIRST, r.src, r.rid NULLS FIRST,
                    r.address NULLS FIRST, r.city NULLS FIRST, r.postal_code NULLS FIRST) AS INTEGER) AS id,
               r.address, r.city, r.postal_code, r.created_at, c.id AS customer_id
        FROM addr_rows r JOIN d_customers c ON c.nif = r.nif""",
    "prod_cand": f"""
        SELECT CAST(1 AS SMALLINT) AS store_id, CAST(id AS VARCHAR) AS source_ref, sku, name, description,
               {_money('price')} AS price, CAST(NULL AS VARCHAR) AS material,
               id AS ord_num, CAST(NULL AS VARCHAR) AS ord_txt, CAST(NULL AS INTEGER) AS ord_pos
        FROM shop_products
        UNION ALL
        SELECT 2, doc_id || '#' || CAST(pos AS VARCHAR), sku, name, NULL, {_money('price')}, material,
               NULL, doc_id, pos
        FROM doc_items
        UNION ALL
        SELECT 3, sale_id, product_sku, product_name, NULL, unit_price, NULL, sale_no, NULL, NULL
        FROM till WHERE product_sku IS NOT NULL AND product_sku <> ''""",
    "prod_win": """
        SELECT * FROM prod_cand
        QUALIFY row_number() OVER (PARTITION BY sku
                ORDER BY store_id, ord_num NULLS FIRST, ord_txt NULLS FIRST, ord_pos NULLS FIRST) = 1""",
    "d_products": """
        SELECT CAST(row_number() OVER (ORDER BY store_id, sku) AS INTEGER) AS id, sku, name, description, price,
               material, store_id
        FROM prod_win""",
    "till_groups": """
        SELECT sdate AS sale_date, nif, min(sale_no) AS first_sale_id, count(*) AS lines
        FROM till GROUP BY ALL""",
    "doc_numbers": """
        SELECT CAST(1 AS SMALLINT) AS store_id, CAST(id AS VARCHAR) AS source_ref,
               CAST(99999999 + row_number() OVER (ORDER BY id) AS BIGINT) AS document_num
        FROM shop_orders
        UNION ALL
        SELECT 2, _id, CAST(99999999 + (SELECT count(*) FROM shop_orders) + row_number() OVER (ORDER BY _id) AS BIGINT)
        FROM order_docs
        UNION ALL
        SELECT 3, strftime(sale_date, '%Y-%m-%d') || '|' || CAST(nif AS VARCHAR),
               CAST(99999999 + (SELECT count(*) FROM shop_orders) + (SELECT count(*) FROM order_docs)
                    + row_number() OVER (ORDER BY first_sale_id, sale_date, nif) AS BIGINT)
        FROM till_groups""",
    "rel_lines": f"""
        SELECT o.id AS order_id, i.id AS item_id, CAST(o.created_at AS DATE) AS sale_date, o.customer_nif AS nif,
               p.sku, CAST(o.document_type_id AS SMALLINT) AS document_type_id, i.quantity,
               {_money('p.price')} AS unit_price,
               CAST(i.quantity * {_money('p.price')} AS DECIMAL(18,2)) AS total_amount,
               CAST(1 AS SMALLINT) AS store_id
        FROM shop_order_items i JOIN shop_orders o ON i.order_id = o.id JOIN shop_products p ON i.product_id = p.id""",
    "doc_lines": f"""
        SELECT i.doc_id, i.pos, d.ddate AS sale_date, d.customer.nif AS nif, i.sku,
               CAST(CASE d.document_type WHEN 'fatura' THEN 1 WHEN 'recibo' THEN 2
                    WHEN 'fatura_simplificada' THEN 3 END AS SMALLINT) AS document_type_id,
               i.qty AS quantity, {_money('i.price')} AS unit_price,
               CAST(i.qty * {_money('i.price')} AS DECIMAL(18,2)) AS total_amount,
               CAST(2 AS SMALLINT) AS store_id
        FROM doc_items i JOIN docs d ON d._id = i.doc_id""",
    "till_lines": """
        SELECT sale_id, sdate AS sale_date, nif, product_sku AS sku, CAST(2 AS SMALLINT) AS document_type_id,
               quantity, unit_price, CAST(quantity * unit_price AS DECIMAL(18,2)) AS total_amount,
               CAST(3 AS SMALLINT) AS store_id, sale_no
        FROM till""",
    "lines": """
        SELECT l.sale_date, l.nif, l.sku, l.document_type_id, l.quantity, l.unit_price, l.total_amount,
               l.store_id, n.document_num, l.order_id AS ord_num, CAST(NULL AS VARCHAR) AS ord_txt,
               l.item_id AS ord_pos
        FROM rel_lines l JOIN doc_numbers n ON n.store_id = 1 AND n.source_ref = CAST(l.order_id AS VARCHAR)
        UNION ALL
        SELECT l.sale_date, l.nif, l.sku, l.document_type_id, l.quantity, l.unit_price, l.total_amount,
               l.store_id, n.document_num, NULL, l.doc_id, l.pos
        FROM doc_lines l JOIN doc_numbers n ON n.store_id = 2 AND n.source_ref = l.doc_id
        UNION ALL
        SELECT l.sale_date, l.nif, l.sku, l.document_type_id, l.quantity, l.unit_price, l.total_amount,
               l.store_id, n.document_num, l.sale_no, NULL, NULL
        FROM till_lines l JOIN doc_numbers n ON n.store_id = 3
             AND n.source_ref = strftime(l.sale_date, '%Y-%m-%d') || '|' || CAST(l.nif AS VARCHAR)""",
    "sales": """
        SELECT CAST(row_number() OVER (ORDER BY l.store_id, l.ord_num NULLS FIRST, l.ord_txt NULLS FIRST,
                    l.ord_pos NULLS FIRST) AS BIGINT) AS id,
               CAST(l.quantity AS SMALLINT) AS quantity, l.unit_price, l.total_amount, l.document_num,
               d.id AS date_id, c.id AS customer_id, l.store_id, p.id AS product_id, l.document_type_id,
               l.sale_date, CAST(year(l.sale_date) AS INTEGER) AS sale_year
        FROM lines l JOIN d_dates d ON d.date = l.sale_date JOIN d_customers c ON c.nif = l.nif
             JOIN d_products p ON p.sku = l.sku""",
}

_DEPENDS: dict[str, tuple[str, ...]] = {
    "till": (),
    "docs": (),
    "doc_items": (),
    "days": ("docs", "till"),
    "d_dates": ("days",),
    "d_stores": (),
    "d_document_types": (),
    "cust_cand": ("till",),
    "cust_win": ("cust_cand",),
    "cust_email": ("cust_win",),
    "d_customers": ("cust_email",),
    "first_seen": ("docs",),
    "new_addr": ("first_seen",),
    "addr_rows": ("new_addr",),
    "d_customer_addresses": ("addr_rows", "d_customers"),
    "prod_cand": ("doc_items", "till"),
    "prod_win": ("prod_cand",),
    "d_products": ("prod_win",),
    "till_groups": ("till",),
    "doc_numbers": ("till_groups",),
    "rel_lines": (),
    "doc_lines": ("doc_items", "docs"),
    "till_lines": ("till",),
    "lines": ("rel_lines", "doc_lines", "till_lines", "doc_numbers"),
    "sales": ("lines", "d_dates", "d_customers", "d_products"),
}


def with_tables(select: str, *needs: str) -> str:
    """One statement: the derived tables `needs` (and what they depend on) as CTEs, then `select`.

    A `select` that starts with a comma goes on with tables of its own.
    """
    order: list[str] = []

    def visit(name: str) -> None:
        if name in order:
            return
        for dep in _DEPENDS[name]:
            visit(dep)
        order.append(name)

    for n in needs:
        visit(n)
    if not order:
        return select.strip()
    ctes = ",\n".join(f"{name} AS ({_CTES[name]}\n)" for name in order)
    separator = "" if select.startswith(",") else "\n"
    return f"WITH {ctes}{separator}{select.strip()}"


_MART = ("sales", "d_dates", "d_stores", "d_document_types", "d_customers", "d_products", "d_customer_addresses")

# ------------------------------------------------------------------ dimensions

DIM_DATE_SQL = with_tables("SELECT * FROM d_dates", "d_dates")
DIM_STORE_SQL = with_tables("SELECT * FROM d_stores", "d_stores")
DIM_DOCUMENT_TYPE_SQL = with_tables("SELECT * FROM d_document_types", "d_document_types")
DIM_CUSTOMER_SQL = with_tables(
    "SELECT id, nif, name, email, phone, registered_at FROM d_customers", "d_customers"
)
EMAIL_COLLISIONS_SQL = with_tables(
    f"SELECT nif, email AS original_email, {_tag('email', 'nif')} AS email FROM cust_email "
    "WHERE email IS NOT NULL AND email_rank > 1",
    "cust_email",
)
FIRST_SEEN_ADDRESSES_SQL = with_tables("SELECT * FROM first_seen", "first_seen")
NEW_ADDRESSES_SQL = with_tables("SELECT * FROM new_addr", "new_addr")
DIM_CUSTOMER_ADDRESS_SQL = with_tables("SELECT * FROM d_customer_addresses", "d_customer_addresses")
DOCUMENT_PRODUCTS_SQL = with_tables(
    "SELECT sku, name, price, material FROM doc_items "
    "QUALIFY row_number() OVER (PARTITION BY sku ORDER BY doc_id, pos) = 1",
    "doc_items",
)
DIM_PRODUCT_SQL = with_tables(
    "SELECT id, sku, name, description, price, material FROM d_products", "d_products"
)

# ------------------------------------------------------------------ source lines and conformance

RELATIONAL_SALES_SQL = with_tables("SELECT * FROM rel_lines", "rel_lines")
DOCUMENT_SALES_SQL = with_tables("SELECT * FROM doc_lines", "doc_lines")
RECEIPT_SALES_SQL = with_tables(
    "SELECT sale_id, sale_date, nif, sku, document_type_id, quantity, unit_price, total_amount, store_id "
    "FROM till_lines",
    "till_lines",
)
RECEIPT_DOCUMENTS_SQL = with_tables("SELECT * FROM till_groups", "till_groups")
NUMBER_DOCUMENTS_SQL = with_tables("SELECT * FROM doc_numbers", "doc_numbers")
FACT_SALES_SQL = with_tables("SELECT * FROM sales", "sales")
ORDER_LINES_SQL = with_tables(
    """SELECT o.id AS order_id, o.created_at, o.customer_nif, o.document_type_id, i.id AS item_id, i.quantity,
              i.product_id, p.sku, p.price
       FROM shop_order_items i JOIN shop_orders o ON i.order_id = o.id JOIN shop_products p ON i.product_id = p.id"""
)
EXPLODE_ORDER_ITEMS_SQL = with_tables("SELECT * FROM doc_items", "doc_items")
TYPE_RECEIPT_LINES_SQL = with_tables(
    "SELECT sale_no AS sale_id, product_name, quantity, unit_price, sdate AS sale_date, customer_name, "
    "customer_email, product_sku AS sku, nif FROM till",
    "till",
)
CONFORM_CUSTOMERS_SQL = with_tables(
    "SELECT store_id, source_ref, nif, name, email, phone, registered_at FROM cust_cand", "cust_cand"
)
CONFORM_PRODUCTS_SQL = with_tables(
    "SELECT store_id, source_ref, sku, name, description, price, material FROM prod_cand", "prod_cand"
)
STRING_FUNCTIONS_SQL = with_tables(
    f"""SELECT nif, first_name || ' ' || last_name AS full_name, {_mask('email')} AS masked_email,
               {_tag('email', 'nif')} AS tagged_email, lower(email) AS email_key
        FROM shop_customers"""
)
DATE_FUNCTIONS_SQL = with_tables(
    """SELECT date, strftime(date, '%Y-%m-%d') AS iso_key, strftime(date, '%d/%m/%Y') AS day_label,
              strftime(date, '%m/%Y') AS month_label, strftime(date, '%Y') AS year_label,
              strftime(date, '%Y') || '-Q' || CAST(quarter(date) AS VARCHAR) AS quarter_label,
              CAST(date - INTERVAL 365 DAY AS DATE) AS trailing_start
       FROM d_dates""",
    "d_dates",
)
NUMERIC_FUNCTIONS_SQL = with_tables(
    f"""SELECT sale_id, quantity, unit_price,
               CAST(ROUND(TRY_CAST(NULLIF(regexp_extract(product_unit_price, {_LEADING_DECIMAL}, 1), '')
                          AS DECIMAL(38,10)) * CAST(0.1 AS DECIMAL(2,1)), 2) AS DECIMAL(18,2)) AS price_tenth,
               CAST(CAST(quantity * unit_price AS DECIMAL(38,2)) AS VARCHAR) || ' €' AS amount_label
        FROM till""",
    "till",
)
DENORMALIZED_SALES_SQL = with_tables(
    """SELECT s.id, s.sale_date, st.name AS store_name, st.location, t.name AS document_type, c.nif,
              c.name AS customer_name, c.email, p.sku, p.name AS product_name, p.material, s.quantity,
              s.unit_price, s.total_amount, s.document_num
       FROM sales s JOIN d_stores st ON st.id = s.store_id JOIN d_document_types t ON t.id = s.document_type_id
            JOIN d_customers c ON c.id = s.customer_id JOIN d_products p ON p.id = s.product_id""",
    *_MART,
)
VALIDATE_SOURCES_SQL = with_tables(
    f"""SELECT 'receipt_export' AS table_name, sale_id AS row_ref, problem
        FROM (SELECT sale_id, unnest(list_filter([
                  CASE WHEN quantity IS NULL THEN 'bad_quantity' END,
                  CASE WHEN unit_price IS NULL THEN 'bad_price' END,
                  CASE WHEN nif IS NULL THEN 'bad_nif' END,
                  CASE WHEN sdate IS NULL THEN 'bad_date' END,
                  CASE WHEN product_sku IS NULL OR product_sku = '' THEN 'blank_sku' END], lambda x: x IS NOT NULL))
                  AS problem
              FROM till)
        UNION ALL
        SELECT 'order_docs', _id, problem
        FROM (SELECT _id, unnest(list_filter([
                  CASE WHEN document_type IS NULL OR document_type NOT IN ('fatura', 'recibo', 'fatura_simplificada')
                       THEN 'bad_document_type' END,
                  CASE WHEN ddate IS NULL THEN 'bad_date' END,
                  CASE WHEN customer.nif IS NULL THEN 'missing_nif' END], lambda x: x IS NOT NULL)) AS problem
              FROM docs)
        UNION ALL
        SELECT 'order_docs', doc_id || '#' || CAST(pos AS VARCHAR), 'missing_sku' FROM doc_items WHERE sku IS NULL""",
    "till",
    "docs",
    "doc_items",
)
CUSTOMERS_BY_SOURCE_OVERLAP_SQL = with_tables(
    """SELECT in_store_1, in_store_2, in_store_3, count(*) AS customers
       FROM (SELECT nif, bool_or(s = 1) AS in_store_1, bool_or(s = 2) AS in_store_2, bool_or(s = 3) AS in_store_3
             FROM (SELECT nif, 1 AS s FROM shop_customers
                   UNION ALL SELECT customer.nif, 2 FROM order_docs
                   UNION ALL SELECT nif, 3 FROM till)
             WHERE nif IS NOT NULL GROUP BY nif)
       GROUP BY ALL""",
    "till",
)

# ------------------------------------------------------------------ the load and its checks

_COUNTS = """
    SELECT 'd_dates' AS table_name, CAST(NULL AS SMALLINT) AS store_id, count(*) AS row_count FROM d_dates
    UNION ALL SELECT 'd_stores', NULL, count(*) FROM d_stores
    UNION ALL SELECT 'd_document_types', NULL, count(*) FROM d_document_types
    UNION ALL SELECT 'd_customers', NULL, count(*) FROM d_customers
    UNION ALL SELECT 'd_customer_addresses', NULL, count(*) FROM d_customer_addresses
    UNION ALL SELECT 'd_products', NULL, count(*) FROM d_products
    UNION ALL SELECT 'sales', NULL, count(*) FROM sales
    UNION ALL SELECT 'sales', store_id, count(*) FROM sales GROUP BY store_id"""
BUILD_MART_SQL = with_tables(_COUNTS, *_MART)
LOAD_COUNTS_SQL = with_tables(
    _COUNTS
    + """
    UNION ALL SELECT 'd_customers', store_id, count(*) FROM d_customers GROUP BY store_id
    UNION ALL SELECT 'd_products', store_id, count(*) FROM d_products GROUP BY store_id""",
    *_MART,
)
_NO_ROWS = "SELECT CAST(NULL AS VARCHAR) AS table_name, CAST(NULL AS VARCHAR) AS key_name, CAST(NULL AS VARCHAR) AS key_value, CAST(NULL AS BIGINT) AS rows WHERE false"
CHECK_UNIQUE_KEYS_SQL = with_tables(
    """SELECT 'sales' AS table_name, 'id' AS key_name, CAST(id AS VARCHAR) AS key_value, count(*) AS rows
       FROM sales GROUP BY id HAVING count(*) > 1
       UNION ALL SELECT 'd_customers', 'email', email, count(*) FROM d_customers GROUP BY email HAVING count(*) > 1
       UNION ALL SELECT 'd_customers', 'nif', CAST(nif AS VARCHAR), count(*) FROM d_customers GROUP BY nif HAVING count(*) > 1
       UNION ALL SELECT 'd_products', 'sku', sku, count(*) FROM d_products GROUP BY sku HAVING count(*) > 1
       UNION ALL SELECT 'd_dates', 'id', CAST(id AS VARCHAR), count(*) FROM d_dates GROUP BY id HAVING count(*) > 1""",
    *_MART,
)
CHECK_REFERENCES_SQL = with_tables(
    """SELECT 'sales' AS table_name, 'customer_id' AS column_name, CAST(customer_id AS VARCHAR) AS missing_value,
              count(*) AS rows
       FROM sales s WHERE NOT EXISTS (SELECT 1 FROM d_customers c WHERE c.id = s.customer_id) GROUP BY customer_id
       UNION ALL
       SELECT 'sales', 'product_id', CAST(product_id AS VARCHAR), count(*)
       FROM sales s WHERE NOT EXISTS (SELECT 1 FROM d_products p WHERE p.id = s.product_id) GROUP BY product_id
       UNION ALL
       SELECT 'sales', 'date_id', CAST(date_id AS VARCHAR), count(*)
       FROM sales s WHERE NOT EXISTS (SELECT 1 FROM d_dates d WHERE d.id = s.date_id) GROUP BY date_id""",
    *_MART,
)
CHECK_COLUMNS_SQL = with_tables(
    """SELECT * FROM (
           SELECT 'd_customers' AS table_name, 'name' AS column_name, 'max_length' AS rule,
                  count_if(length(name) > 64) AS rows FROM d_customers
           UNION ALL SELECT 'd_customers', 'email', 'max_length', count_if(length(email) > 320) FROM d_customers
           UNION ALL SELECT 'd_customers', 'phone', 'max_length', count_if(length(phone) > 32) FROM d_customers
           UNION ALL SELECT 'd_products', 'name', 'max_length', count_if(length(name) > 64) FROM d_products
           UNION ALL SELECT 'd_products', 'sku', 'max_length', count_if(length(sku) > 64) FROM d_products
           UNION ALL SELECT 'd_products', 'material', 'max_length', count_if(length(material) > 64) FROM d_products
           UNION ALL SELECT 'd_customer_addresses', 'address', 'max_length', count_if(length(address) > 128)
                     FROM d_customer_addresses
           UNION ALL SELECT 'd_customer_addresses', 'city', 'max_length', count_if(length(city) > 40)
                     FROM d_customer_addresses
           UNION ALL SELECT 'd_customer_addresses', 'postal_code', 'max_length', count_if(length(postal_code) > 8)
                     FROM d_customer_addresses
           UNION ALL SELECT 'd_customers', 'email', 'not_null', count_if(email IS NULL) FROM d_customers
           UNION ALL SELECT 'd_customers', 'name', 'not_null', count_if(name IS NULL) FROM d_customers
           UNION ALL SELECT 'd_products', 'name', 'not_null', count_if(name IS NULL) FROM d_products)
       WHERE rows > 0""",
    *_MART,
)

# ------------------------------------------------------------------ reports

_SBS = """SELECT st.name, st.location, CAST(sum(s.total_amount) AS DOUBLE) AS total_sales,
                 count(*) AS num_transactions
          FROM sales s JOIN d_stores st ON st.id = s.store_id {where}
          GROUP BY st.name, st.location ORDER BY total_sales DESC, st.name"""
SALES_BY_STORE_SQL = with_tables(_SBS.format(where=""), "sales", "d_stores")
TRAILING_YEAR_SALES_BY_STORE_SQL = with_tables(
    _SBS.format(where="WHERE s.sale_date BETWEEN DATE '2024-12-31' AND DATE '2025-12-31'"), "sales", "d_stores"
)
SALES_BY_STORE_IN_RANGE_SQL = with_tables(
    _SBS.format(where="WHERE s.sale_date BETWEEN DATE '2023-03-01' AND DATE '2023-05-31'"), "sales", "d_stores"
)
SALES_BY_DOCUMENT_TYPE_SQL = with_tables(
    """SELECT t.name, CAST(sum(s.total_amount) AS DOUBLE) AS total_sales, count(*) AS num_transactions
       FROM sales s JOIN d_document_types t ON t.id = s.document_type_id
       GROUP BY t.name ORDER BY total_sales DESC, t.name""",
    "sales",
    "d_document_types",
)
DOCUMENT_TYPE_SHARE_SQL = with_tables(
    """SELECT name, total_sales, total_sales / sum(total_sales) OVER () AS share
       FROM (SELECT t.name, CAST(sum(s.total_amount) AS DOUBLE) AS total_sales
             FROM sales s JOIN d_document_types t ON t.id = s.document_type_id GROUP BY t.name)""",
    "sales",
    "d_document_types",
)
TOP_PRODUCTS_SQL = with_tables(
    """SELECT p.name, p.sku, p.material, CAST(sum(s.total_amount) AS DOUBLE) AS total_sales,
              CAST(sum(s.quantity) AS BIGINT) AS total_quantity,
              CAST(sum(s.unit_price) AS DOUBLE) / count(*) AS avg_price
       FROM sales s JOIN d_products p ON p.id = s.product_id
       GROUP BY p.name, p.sku, p.material
       ORDER BY sum(s.total_amount) DESC, p.name, p.sku, p.material NULLS FIRST LIMIT 10""",
    "sales",
    "d_products",
)
TOP_CUSTOMERS_SQL = with_tables(
    f"""SELECT name, {_mask('email')} AS email, total_sales, num_transactions, avg_transaction_value
        FROM (SELECT c.name, c.email, CAST(sum(s.total_amount) AS DOUBLE) AS total_sales,
                     count(*) AS num_transactions,
                     CAST(sum(s.total_amount) AS DOUBLE) / count(*) AS avg_transaction_value,
                     sum(s.total_amount) AS exact
              FROM sales s JOIN d_customers c ON c.id = s.customer_id GROUP BY c.name, c.email
              ORDER BY exact DESC, c.name, c.email NULLS FIRST LIMIT 10)""",
    "sales",
    "d_customers",
)


def _series(label: str, keys: str) -> str:
    return f"""SELECT {label} AS period, CAST(sum(total_amount) AS DOUBLE) AS total_sales,
                      count(*) AS num_transactions,
                      CAST(sum(total_amount) AS DOUBLE) / count(*) AS avg_transaction_value
               FROM sales GROUP BY {keys} ORDER BY {keys}"""


SALES_BY_DAY_SQL = with_tables(_series("strftime(sale_date, '%d/%m/%Y')", "sale_date"), "sales")
SALES_BY_MONTH_SQL = with_tables(
    _series("strftime(make_date(year(sale_date), month(sale_date), 1), '%m/%Y')", "year(sale_date), month(sale_date)"),
    "sales",
)
SALES_BY_YEAR_SQL = with_tables(_series("CAST(year(sale_date) AS VARCHAR)", "year(sale_date)"), "sales")
PERIOD_SUMMARY_BY_MONTH_SQL = with_tables(
    """SELECT COALESCE(CAST(sum(t) AS DOUBLE), 0) AS grand_total,
              CASE WHEN count(*) > 0 THEN CAST(sum(t) AS DOUBLE) / count(*) END AS mean_per_period,
              CAST(max(t) AS DOUBLE) AS best_total,
              arg_min(strftime(make_date(y, m, 1), '%m/%Y'), (-t, y, m)) AS best_period
       FROM (SELECT year(sale_date) AS y, month(sale_date) AS m, sum(total_amount) AS t FROM sales GROUP BY ALL)""",
    "sales",
)
DATE_ID_BOUNDS_SQL = with_tables(
    """SELECT min(id) AS min_date_id, max(id) AS max_date_id FROM d_dates
       WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'""",
    "d_dates",
)

# ------------------------------------------------------------------ cube

_MONTH = "strftime(make_date(year(s.sale_date), month(s.sale_date), 1), '%m/%Y')"


def _monthly(join: str, where: str, limit: str = "LIMIT 100") -> str:
    return f"""SELECT period, total_sales FROM (
                   SELECT {_MONTH} AS period, CAST(sum(s.total_amount) AS DOUBLE) AS total_sales,
                          year(s.sale_date) AS y, month(s.sale_date) AS m
                   FROM sales s {join} WHERE {where} GROUP BY ALL ORDER BY y, m {limit})
               ORDER BY right(period, 4), left(period, 2)"""


SLICE_STORE_BY_MONTH_SQL = with_tables(
    _monthly("JOIN d_stores st ON st.id = s.store_id", "st.name = 'Pastel & Tradição'"), "sales", "d_stores"
)
SLICE_YEAR_BY_MONTH_SQL = with_tables(_monthly("", "year(s.sale_date) = 2024"), "sales")
SLICE_PRODUCT_BY_MONTH_SQL = with_tables(
    _monthly("JOIN d_products p ON p.id = s.product_id", "p.name = 'Pão de Trigo 500g'"), "sales", "d_products"
)
SLICE_CUSTOMER_BY_MONTH_SQL = with_tables(
    _monthly("JOIN d_customers c ON c.id = s.customer_id", "c.name = 'Ana Silva'"), "sales", "d_customers"
)
SLICE_DOCUMENT_TYPE_BY_MONTH_SQL = with_tables(
    _monthly("JOIN d_document_types t ON t.id = s.document_type_id", "t.name = 'Recibo'"),
    "sales",
    "d_document_types",
)
DICE_STORE_TYPE_BY_MONTH_SQL = with_tables(
    _monthly(
        "JOIN d_stores st ON st.id = s.store_id JOIN d_document_types t ON t.id = s.document_type_id",
        "st.name = 'Aroma da Sé' AND t.name = 'Recibo'",
        "",
    ),
    "sales",
    "d_stores",
    "d_document_types",
)
DICE_STORE_PRODUCT_BY_MONTH_SQL = with_tables(
    _monthly(
        "JOIN d_stores st ON st.id = s.store_id JOIN d_products p ON p.id = s.product_id",
        "st.name = 'Doce Norte' AND p.name = 'Pão de Trigo 500g'",
        "",
    ),
    "sales",
    "d_stores",
    "d_products",
)
DRILL_DOWN_QUARTER_SQL = with_tables(
    """SELECT CAST(y AS VARCHAR) || '-Q' || CAST(q AS VARCHAR) AS period, total_sales FROM (
           SELECT year(sale_date) AS y, quarter(sale_date) AS q, CAST(sum(total_amount) AS DOUBLE) AS total_sales
           FROM sales GROUP BY ALL) ORDER BY y, q""",
    "sales",
)
DRILL_DOWN_YEAR_SQL = with_tables(
    """SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(sum(total_amount) AS DOUBLE) AS total_sales
       FROM sales GROUP BY ALL ORDER BY year""",
    "sales",
)
DRILL_DOWN_DAY_SQL = with_tables(
    """SELECT strftime(sale_date, '%d/%m/%Y') AS period, CAST(sum(total_amount) AS DOUBLE) AS total_sales
       FROM sales GROUP BY sale_date ORDER BY sale_date LIMIT 100""",
    "sales",
)
ROLLUP_MONTH_WITH_TOTAL_SQL = with_tables(
    """SELECT strftime(make_date(y, m, 1), '%m/%Y') AS period, CAST(t AS DOUBLE) AS total_sales,
              CAST(sum(t) OVER () AS DOUBLE) AS period_total
       FROM (SELECT year(sale_date) AS y, month(sale_date) AS m, sum(total_amount) AS t FROM sales GROUP BY ALL)
       ORDER BY y, m""",
    "sales",
)
ROLLUP_DAY_WITH_TOTAL_SQL = with_tables(
    """SELECT strftime(d, '%d/%m/%Y') AS period, CAST(t AS DOUBLE) AS total_sales,
              CAST(sum(t) OVER () AS DOUBLE) AS period_total
       FROM (SELECT sale_date AS d, sum(total_amount) AS t FROM sales GROUP BY ALL ORDER BY d LIMIT 100)
       ORDER BY d""",
    "sales",
)
_MATERIAL = """SELECT COALESCE(p.material, 'Não Especificado') AS category,
                      CAST(sum(s.total_amount) AS DOUBLE) AS total_sales, count(DISTINCT s.product_id) AS num_products
               FROM sales s JOIN d_products p ON p.id = s.product_id GROUP BY ALL"""
ROLLUP_MATERIAL_SQL = with_tables(_MATERIAL + " ORDER BY total_sales DESC, category", "sales", "d_products")
MATERIAL_SHARE_SQL = with_tables(
    f"SELECT category, total_sales, total_sales / sum(total_sales) OVER () AS share FROM ({_MATERIAL})",
    "sales",
    "d_products",
)
ROLLUP_LOCATION_SQL = with_tables(
    """SELECT st.location, CAST(sum(s.total_amount) AS DOUBLE) AS total_sales, count(DISTINCT s.store_id) AS num_stores
       FROM sales s JOIN d_stores st ON st.id = s.store_id GROUP BY ALL ORDER BY total_sales DESC, location""",
    "sales",
    "d_stores",
)
PIVOT_STORE_MONTH_LONG_SQL = with_tables(
    f"""SELECT st.name AS row_dim, {_MONTH} AS col_dim, CAST(sum(s.total_amount) AS DOUBLE) AS total_sales
        FROM sales s JOIN d_stores st ON st.id = s.store_id GROUP BY ALL ORDER BY row_dim, col_dim""",
    "sales",
    "d_stores",
)
PIVOT_PRODUCT_YEAR_LONG_SQL = with_tables(
    """SELECT p.name AS row_dim, CAST(year(s.sale_date) AS VARCHAR) AS col_dim,
              CAST(sum(s.total_amount) AS DOUBLE) AS total_sales
       FROM sales s JOIN d_products p ON p.id = s.product_id GROUP BY ALL ORDER BY row_dim, col_dim""",
    "sales",
    "d_products",
)
_STORE_TYPE_WIDE = """
    SELECT st.name AS linha,
           COALESCE(CAST(sum(s.total_amount) FILTER (WHERE t.name = 'Fatura') AS DOUBLE), 0) AS fatura,
           COALESCE(CAST(sum(s.total_amount) FILTER (WHERE t.name = 'Fatura Simplificada') AS DOUBLE), 0)
               AS fatura_simplificada,
           COALESCE(CAST(sum(s.total_amount) FILTER (WHERE t.name = 'Recibo') AS DOUBLE), 0) AS recibo
    FROM sales s JOIN d_stores st ON st.id = s.store_id JOIN d_document_types t ON t.id = s.document_type_id
    GROUP BY st.name ORDER BY linha"""
PIVOT_STORE_TYPE_WIDE_SQL = with_tables(_STORE_TYPE_WIDE, "sales", "d_stores", "d_document_types")
EXPORT_PIVOT_CSV_SQL = PIVOT_STORE_TYPE_WIDE_SQL
DIMENSION_MEMBERS_SQL = with_tables(
    """SELECT 'store' AS dimension, name AS member FROM (SELECT DISTINCT name FROM d_stores)
       UNION ALL SELECT 'document_type', name FROM (SELECT DISTINCT name FROM d_document_types)
       UNION ALL SELECT 'year', CAST(year AS VARCHAR) FROM (SELECT DISTINCT year FROM d_dates)
       UNION ALL SELECT 'product', name FROM (SELECT DISTINCT name FROM d_products WHERE name IS NOT NULL ORDER BY name LIMIT 100)
       UNION ALL SELECT 'customer', name FROM (SELECT DISTINCT name FROM d_customers WHERE name IS NOT NULL ORDER BY name LIMIT 100)""",
    *_MART,
)

# ------------------------------------------------------------------ source preparation

RESCALE_PRICES_SQL = with_tables(
    f"""SELECT sale_id, CAST(CAST(ROUND(TRY_CAST(NULLIF(regexp_extract(product_unit_price, {_LEADING_DECIMAL}, 1), '')
                   AS DECIMAL(38,10)) * CAST(0.1 AS DECIMAL(2,1)), 2) AS DECIMAL(18,2)) AS VARCHAR) AS product_unit_price
        FROM receipt_export"""
)
KEY_POOLS_SQL = with_tables(
    """SELECT 'sku' AS kind, value FROM (
           SELECT sku AS value FROM shop_products
           UNION SELECT sku FROM doc_items WHERE sku IS NOT NULL)
       UNION ALL
       SELECT 'nif', value FROM (
           SELECT CAST(nif AS VARCHAR) AS value FROM shop_customers
           UNION SELECT CAST(customer.nif AS VARCHAR) FROM order_docs WHERE customer.nif IS NOT NULL)""",
    "doc_items",
)
DEDUPE_ORDER_ITEMS_SQL = with_tables(
    """SELECT id, quantity, product_id, order_id FROM shop_order_items
       QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY id) = 1"""
)
INITIAL_ADDRESSES_SQL = with_tables(
    """SELECT c.nif, k.address, k.city, k.postalCode AS postal_code, c.registered_at AS created_at
       FROM shop_customers c LEFT JOIN customer_catalog k ON k.nif = c.nif"""
)

# ------------------------------------------------------------------ customer geography and baskets

CUSTOMER_ADDRESS_ON_DATE_SQL = with_tables(
    """SELECT c.nif, a.customer_id, a.address, a.city, a.postal_code, a.created_at AS since
       FROM d_customer_addresses a JOIN d_customers c ON c.id = a.customer_id
       WHERE CAST(a.created_at AS DATE) <= DATE '2025-12-31'
       QUALIFY row_number() OVER (PARTITION BY a.customer_id ORDER BY a.created_at DESC, a.id DESC) = 1""",
    *_MART,
)
SALES_BY_CITY_SQL = with_tables(
    """SELECT city, CAST(sum(t) AS DOUBLE) AS total_sales, count(DISTINCT customer_id) AS customers
       FROM (SELECT d.customer_id, d.t,
                    (SELECT a.city FROM d_customer_addresses a
                     WHERE a.customer_id = d.customer_id AND CAST(a.created_at AS DATE) <= d.sale_date
                     ORDER BY a.created_at DESC, a.id DESC LIMIT 1) AS city
             FROM (SELECT customer_id, sale_date, sum(total_amount) AS t FROM sales GROUP BY ALL) d)
       GROUP BY city ORDER BY total_sales DESC, city NULLS FIRST""",
    *_MART,
)
BASKET_SIZE_BY_STORE_SQL = with_tables(
    """SELECT st.name, st.location, count(*) AS documents, CAST(sum(v) AS DOUBLE) / count(*) AS avg_document_value,
              sum(n) / count(*) AS avg_lines_per_document
       FROM (SELECT store_id, document_num, sum(total_amount) AS v, count(*) AS n FROM sales GROUP BY ALL) d
            JOIN d_stores st ON st.id = d.store_id
       GROUP BY st.name, st.location ORDER BY documents DESC, st.name""",
    *_MART,
)

# Query name -> reference SQL, for the queries whose result the SQL states exactly.
# Rules between products that one in a thousand baskets hold together.
PRODUCTS_BOUGHT_TOGETHER_SQL = with_tables(
    """, held AS (SELECT DISTINCT document_num, sku FROM sales s JOIN d_products p ON p.id = s.product_id),
       everything AS (SELECT count(DISTINCT document_num) AS n FROM held),
       alone AS (SELECT sku, count(*) AS n FROM held GROUP BY ALL),
       pairs AS (SELECT a.sku, b.sku AS other_sku, count(*) AS baskets
                 FROM held a JOIN held b ON a.document_num = b.document_num AND a.sku <> b.sku GROUP BY ALL)
       SELECT pairs.sku, other_sku, baskets, baskets / e.n AS support, baskets / a.n AS confidence,
              (baskets / a.n) / (b.n / e.n) AS lift
       FROM pairs JOIN alone a ON a.sku = pairs.sku JOIN alone b ON b.sku = other_sku, everything e
       WHERE baskets * 1000 >= e.n""",
    "sales",
)

# Sales by month and by how many months late they arrived.
RESTATED_MONTHS_SQL = with_tables(
    """, arrived AS (
           SELECT store_id, sale_date, total_amount, arrived_at FROM rel_lines LEFT JOIN order_arrivals USING (order_id)
           UNION ALL
           SELECT store_id, sale_date, total_amount,
                  make_timestamp(CAST('0x' || substr(doc_id, 1, 8) AS BIGINT) * 1000000) FROM doc_lines
           UNION ALL
           SELECT store_id, sale_date, total_amount, arrived_at FROM till_lines LEFT JOIN receipt_arrivals USING (sale_id)),
       added AS (
           SELECT store_id, date_trunc('month', sale_date) AS m,
                  CAST(greatest(0, coalesce(date_diff('month', date_trunc('month', sale_date), date_trunc('month', arrived_at)), 0))
                       AS INTEGER) AS months_late,
                  count(*) AS lines, sum(total_amount) AS added
           FROM arrived GROUP BY ALL)
       SELECT store_id, strftime(m, '%m/%Y') AS month, months_late, lines, CAST(added AS DOUBLE) AS added_sales,
              CAST(sum(added) OVER upto AS DOUBLE) AS reported_sales,
              CAST(sum(added) OVER upto AS DOUBLE) / nullif(CAST(sum(added) OVER (PARTITION BY store_id, m) AS DOUBLE), 0)
                  AS completeness
       FROM added WINDOW upto AS (PARTITION BY store_id, m ORDER BY months_late)""",
    "rel_lines",
    "doc_lines",
    "till_lines",
)

# Customers and sales by month of first purchase and months since.
CUSTOMER_RETENTION_SQL = with_tables(
    """, firsts AS (SELECT customer_id, date_trunc('month', min(sale_date)) AS first FROM sales GROUP BY ALL),
       found AS (SELECT first, CAST(date_diff('month', first, date_trunc('month', sale_date)) AS INTEGER) AS months_since,
                        count(DISTINCT customer_id) AS customers, CAST(sum(total_amount) AS DOUBLE) AS total_sales
                 FROM sales JOIN firsts USING (customer_id) GROUP BY ALL)
       SELECT strftime(f.first, '%m/%Y') AS cohort, f.months_since, f.customers, f.customers / w.customers AS retention,
              f.total_sales
       FROM found f JOIN found w ON w.first = f.first AND w.months_since = 0""",
    "sales",
)

# Every line of the three stores with its problems; a bad line has no values.
_LINE_PROBLEMS = """nullif(concat_ws(',',
    CASE WHEN sale_date IS NULL THEN 'bad_date' END,
    CASE WHEN document_type_id IS NULL THEN 'bad_document_type' END,
    CASE WHEN nif IS NULL THEN 'bad_nif' END,
    CASE WHEN unit_price IS NULL THEN 'bad_price' END,
    CASE WHEN TRY_CAST(quantity AS SMALLINT) IS NULL THEN 'bad_quantity' END,
    CASE WHEN sku IS NULL OR length(sku) > 64 OR (store_id = 3 AND sku = '') THEN 'bad_sku' END), '')"""
_LINE_VALUES = ("sale_date", "nif", "sku", "document_type_id", "quantity", "unit_price", "total_amount")
CHECKED_LINES_SQL = with_tables(
    f"""SELECT store_id, line_ref, problems,
               {', '.join(f"CASE WHEN problems IS NULL THEN {c} END AS {c}" for c in _LINE_VALUES)}
        FROM (SELECT *, {_LINE_PROBLEMS} AS problems FROM (
            SELECT CAST(item_id AS VARCHAR) AS line_ref, store_id, {', '.join(_LINE_VALUES)} FROM rel_lines
            UNION ALL
            SELECT doc_id || '#' || pos, store_id, {', '.join(_LINE_VALUES)} FROM doc_lines
            UNION ALL
            SELECT sale_id, store_id, {', '.join(_LINE_VALUES)} FROM till_lines))""",
    "rel_lines",
    "doc_lines",
    "till_lines",
)

# Totals by every choice of store, document type and product, over all time, by year and by month.
_TIMES = (("", "NULL"), ("year", "strftime(s.sale_date, '%Y')"), ("month", "strftime(s.sale_date, '%m/%Y')"))
SALES_CUBE_SQL = with_tables(
    "\nUNION ALL\n".join(
        f"""SELECT '{','.join(x for x in (*names, time) if x)}' AS grouping,
                   {'st.name' if 'store' in names else 'NULL'} AS store,
                   {'t.name' if 'document_type' in names else 'NULL'} AS document_type,
                   {'p.name' if 'product' in names else 'NULL'} AS product,
                   {period} AS period, CAST(sum(s.total_amount) AS DOUBLE) AS total_sales, count(*) AS lines
            FROM sales s JOIN d_stores st ON st.id = s.store_id JOIN d_document_types t ON t.id = s.document_type_id
                 JOIN d_products p ON p.id = s.product_id
            GROUP BY 1, 2, 3, 4, 5"""
        for n in range(4)
        for names in combinations(("store", "document_type", "product"), n)
        for time, period in _TIMES
    ),
    *_MART,
)

REFERENCE_SQL = {
    "dim_date": DIM_DATE_SQL,
    "dim_store": DIM_STORE_SQL,
    "dim_document_type": DIM_DOCUMENT_TYPE_SQL,
    "dim_customer": DIM_CUSTOMER_SQL,
    "resolve_email_collisions": EMAIL_COLLISIONS_SQL,
    "first_seen_addresses": FIRST_SEEN_ADDRESSES_SQL,
    "new_addresses": NEW_ADDRESSES_SQL,
    "dim_customer_address": DIM_CUSTOMER_ADDRESS_SQL,
    "document_products": DOCUMENT_PRODUCTS_SQL,
    "dim_product": DIM_PRODUCT_SQL,
    "relational_sales": RELATIONAL_SALES_SQL,
    "document_sales": DOCUMENT_SALES_SQL,
    "receipt_sales": RECEIPT_SALES_SQL,
    "receipt_documents": RECEIPT_DOCUMENTS_SQL,
    "number_documents": NUMBER_DOCUMENTS_SQL,
    "fact_sales": FACT_SALES_SQL,
    "order_lines": ORDER_LINES_SQL,
    "explode_order_items": EXPLODE_ORDER_ITEMS_SQL,
    "type_receipt_lines": TYPE_RECEIPT_LINES_SQL,
    "conform_customers": CONFORM_CUSTOMERS_SQL,
    "conform_products": CONFORM_PRODUCTS_SQL,
    "string_functions": STRING_FUNCTIONS_SQL,
    "date_functions": DATE_FUNCTIONS_SQL,
    "numeric_functions": NUMERIC_FUNCTIONS_SQL,
    "denormalized_sales": DENORMALIZED_SALES_SQL,
    "build_mart": BUILD_MART_SQL,
    "validate_sources": VALIDATE_SOURCES_SQL,
    "load_counts": LOAD_COUNTS_SQL,
    "check_unique_keys": CHECK_UNIQUE_KEYS_SQL,
    "check_references": CHECK_REFERENCES_SQL,
    "check_columns": CHECK_COLUMNS_SQL,
    "append_new_products": DIM_PRODUCT_SQL,
    "customers_by_source_overlap": CUSTOMERS_BY_SOURCE_OVERLAP_SQL,
    "rollup_month_with_total": ROLLUP_MONTH_WITH_TOTAL_SQL,
    "rollup_day_with_total": ROLLUP_DAY_WITH_TOTAL_SQL,
    "sales_cube": SALES_CUBE_SQL,
    "products_bought_together": PRODUCTS_BOUGHT_TOGETHER_SQL,
    "customer_retention": CUSTOMER_RETENTION_SQL,
    "restate_closed_months": RESTATED_MONTHS_SQL,
    "build_mart_with_quarantine": CHECKED_LINES_SQL,
    "rollup_material": ROLLUP_MATERIAL_SQL,
    "rollup_location": ROLLUP_LOCATION_SQL,
    "material_share": MATERIAL_SHARE_SQL,
    "pivot_store_month_long": PIVOT_STORE_MONTH_LONG_SQL,
    "pivot_product_year_long": PIVOT_PRODUCT_YEAR_LONG_SQL,
    "pivot_store_type_wide": PIVOT_STORE_TYPE_WIDE_SQL,
    "dimension_members": DIMENSION_MEMBERS_SQL,
    "slice_store_by_month": SLICE_STORE_BY_MONTH_SQL,
    "slice_year_by_month": SLICE_YEAR_BY_MONTH_SQL,
    "slice_product_by_month": SLICE_PRODUCT_BY_MONTH_SQL,
    "slice_customer_by_month": SLICE_CUSTOMER_BY_MONTH_SQL,
    "slice_document_type_by_month": SLICE_DOCUMENT_TYPE_BY_MONTH_SQL,
    "dice_store_type_by_month": DICE_STORE_TYPE_BY_MONTH_SQL,
    "dice_store_product_by_month": DICE_STORE_PRODUCT_BY_MONTH_SQL,
    "drill_down_quarter": DRILL_DOWN_QUARTER_SQL,
    "drill_down_year": DRILL_DOWN_YEAR_SQL,
    "drill_down_day": DRILL_DOWN_DAY_SQL,
    "sales_by_store": SALES_BY_STORE_SQL,
    "sales_by_document_type": SALES_BY_DOCUMENT_TYPE_SQL,
    "top_products": TOP_PRODUCTS_SQL,
    "top_customers": TOP_CUSTOMERS_SQL,
    "sales_by_day": SALES_BY_DAY_SQL,
    "sales_by_month": SALES_BY_MONTH_SQL,
    "sales_by_year": SALES_BY_YEAR_SQL,
    "period_summary_by_month": PERIOD_SUMMARY_BY_MONTH_SQL,
    "document_type_share": DOCUMENT_TYPE_SHARE_SQL,
    "date_id_bounds": DATE_ID_BOUNDS_SQL,
    "trailing_year_sales_by_store": TRAILING_YEAR_SALES_BY_STORE_SQL,
    "sales_by_store_in_range": SALES_BY_STORE_IN_RANGE_SQL,
    "rescale_prices": RESCALE_PRICES_SQL,
    "key_pools": KEY_POOLS_SQL,
    "dedupe_order_items": DEDUPE_ORDER_ITEMS_SQL,
    "initial_addresses": INITIAL_ADDRESSES_SQL,
    "export_pivot_csv": EXPORT_PIVOT_CSV_SQL,
    "stream_document_sales": DOCUMENT_SALES_SQL,
    "stream_receipt_sales": RECEIPT_SALES_SQL,
    "stream_relational_sales": RELATIONAL_SALES_SQL,
    "customer_address_on_date": CUSTOMER_ADDRESS_ON_DATE_SQL,
    "sales_by_city": SALES_BY_CITY_SQL,
    "basket_size_by_store": BASKET_SIZE_BY_STORE_SQL,
    "stream_daily_store_totals": with_tables(
        """SELECT store_id, sale_date, CAST(sum(total_amount) AS DOUBLE) AS total_sales, count(*) AS lines
           FROM sales GROUP BY ALL""",
        "sales",
    ),
}

SOURCE_TABLES = (
    "shop_customers",
    "shop_addresses",
    "shop_products",
    "document_types",
    "shop_orders",
    "shop_order_items",
    "order_docs",
    "receipt_export",
    "order_arrivals",
    "receipt_arrivals",
    "customer_catalog",
    "product_catalog",
)
