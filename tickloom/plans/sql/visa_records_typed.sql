-- uses: typed_visas
SELECT * FROM typed_visas
