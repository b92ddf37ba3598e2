-- The members of each landed document, typed, with its lists still nested.
SELECT
    contest_number,
    try_cast(payload ->> 'acumulado' AS boolean) AS is_accumulated,
    try_strptime(payload ->> 'dataApuracao', '%d/%m/%Y')::date AS draw_date,
    try_strptime(payload ->> 'dataProximoConcurso', '%d/%m/%Y')::date AS next_draw_date,
    try_cast(payload ->> 'exibirDetalhamentoPorCidade' AS boolean) AS show_city_detail,
    try_cast(payload ->> 'indicadorConcursoEspecial' AS int) AS special_contest_indicator,
    payload ->> 'localSorteio' AS draw_location,
    payload ->> 'nomeMunicipioUFSorteio' AS draw_city_state,
    try_cast(payload ->> 'numeroConcursoAnterior' AS bigint) AS previous_contest_number,
    try_cast(payload ->> 'numeroConcursoFinal_0_5' AS bigint) AS final_contest_number_0_5,
    try_cast(payload ->> 'numeroConcursoProximo' AS bigint) AS next_contest_number,
    payload ->> 'observacao' AS remarks,
    try_cast(payload ->> 'valorArrecadado' AS decimal(18, 2)) AS collected_amount,
    try_cast(payload ->> 'valorAcumuladoConcurso_0_5' AS decimal(18, 2)) AS accumulated_amount_0_5,
    try_cast(payload ->> 'valorAcumuladoConcursoEspecial' AS decimal(18, 2))
        AS special_accumulated_amount,
    try_cast(payload ->> 'valorAcumuladoProximoConcurso' AS decimal(18, 2))
        AS next_accumulated_amount,
    try_cast(payload ->> 'valorEstimadoProximoConcurso' AS decimal(18, 2)) AS next_estimated_prize,
    try_cast(payload ->> 'valorSaldoReservaGarantidora' AS decimal(18, 2))
        AS guarantee_fund_balance,
    try_cast(payload ->> 'valorTotalPremioFaixaUm' AS decimal(18, 2))
        AS total_prize_tier_one_amount,
    [try_cast(b AS int) FOR b IN (payload ->> '$.dezenasSorteadasOrdemSorteio[*]')] AS balls,
    [try_cast(b AS int) FOR b IN (payload ->> '$.listaDezenas[*]')] AS sorted_balls,
    json_extract(payload, '$.listaRateioPremio[*]') AS tiers,
    json_extract(payload, '$.listaMunicipioUFGanhadores[*]') AS municipalities
FROM landed_draws
