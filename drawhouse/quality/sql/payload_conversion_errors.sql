WITH scalars (member_nm, kind) AS (
    SELECT unnest(['dataApuracao', 'dataProximoConcurso']), 'date'
    UNION ALL SELECT unnest(['acumulado', 'exibirDetalhamentoPorCidade']), 'boolean'
    UNION ALL SELECT 'indicadorConcursoEspecial', 'int'
    UNION ALL SELECT 'numeroConcurso' || unnest(['Anterior', 'Proximo', 'Final_0_5']), 'bigint'
    UNION ALL SELECT 'valor' || unnest([
        'Arrecadado', 'AcumuladoConcurso_0_5', 'AcumuladoConcursoEspecial',
        'AcumuladoProximoConcurso', 'EstimadoProximoConcurso', 'SaldoReservaGarantidora',
        'TotalPremioFaixaUm'
    ]), 'amount'
),
fields (list_nm, member_nm, path, kind) AS (
    VALUES
        ('dezenasSorteadasOrdemSorteio', 'dezenasSorteadasOrdemSorteio', '', 'int'),
        ('listaRateioPremio', 'numeroDeGanhadores', '/numeroDeGanhadores', 'int'),
        ('listaRateioPremio', 'valorPremio', '/valorPremio', 'amount'),
        ('listaMunicipioUFGanhadores', 'ganhadores', '/ganhadores', 'int')
),
sent AS (
    SELECT contest_number, member_nm, 0 AS element_nbr, payload ->> member_nm AS raw_value, kind
    FROM landed_draws, scalars
    UNION ALL
    SELECT
        contest_number, member_nm, i::int + 1,
        payload ->> format('/{}/{}{}', list_nm, i, path), kind
    FROM landed_draws, fields, unnest(range(json_array_length(payload, list_nm)::bigint)) t (i)
)
SELECT * EXCLUDE (kind)
FROM sent
WHERE raw_value IS NOT NULL AND CASE kind
    WHEN 'date' THEN try_strptime(raw_value, '%d/%m/%Y') IS NULL
    WHEN 'boolean' THEN raw_value NOT IN ('true', 'false')
    WHEN 'int' THEN try_cast(raw_value AS int) IS NULL
    WHEN 'bigint' THEN try_cast(raw_value AS bigint) IS NULL
    ELSE try_cast(raw_value AS decimal(18, 2)) IS NULL
END
